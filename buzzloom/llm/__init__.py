"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer `doc_id` and a `text`; some also read `lang` and `source`.
Unless an operator documents otherwise:

- Null text is treated as empty, and a null `lang` or `source` as a distinct value.
- Texts are never truncated. Task memory scales with the longest text and can reach 100 times its size.
- Rows with the same `doc_id` and `text` are treated as one document and all get the same result.
- "Earlier" means a smaller `doc_id`. Null ids sort last, and ties are broken by the SHA-256 of the text.
- Other columns pass through unchanged, unless overwritten by an output column of the same name.
- Empty input produces an empty result with the same columns.
"""
