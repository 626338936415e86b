from buzzloom.cli import main

main()
