"""Post embeddings: similarity search across rival technologies and unsupervised topic clustering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzloom.catalog import job
from buzzloom.functions.posts import is_scorable
from buzzloom.functions.vectors import VectorUnpacker, to_matrix
from buzzloom.models.encoder import Encoder
from buzzloom.operators.kmeans import cluster_groups
from buzzloom.operators.neighbours import nearest_neighbours
from buzzloom.sources.tables import read_current_posts, read_table
from buzzloom.storage.workspace import materialize
from buzzloom.topics import RIVALS


def embed_posts(posts: DataFrame, encoder: Encoder, packed: bool = False) -> DataFrame:
    """Return a unit `vector` for each embeddable English post. If `packed`, decode it with `encoder.unpack`."""
    encode = encoder.with_packed_vector if packed else encoder.with_vector
    encoded = encode(posts.filter(is_scorable()))
    # Drop null vectors with explode: a filter would be pushed below this projection and encode every post twice.
    return encoded.selectExpr(
        "pk_id", "twitter_query", "explode(array_compact(array(vector))) AS vector"
    )


def closest_rival_posts(
    vectors: DataFrame,
    k: int = 5,
    rivals: Sequence[str] = RIVALS,
    unpack: VectorUnpacker = to_matrix,
) -> DataFrame:
    """Find each post's `k` approximate nearest neighbours among the rival technology's posts by cosine similarity."""
    first_tag, second_tag = rivals
    rival = F.when(F.col("group") == first_tag, second_tag).otherwise(first_tag)
    points = vectors.selectExpr(
        "pk_id AS id", "twitter_query AS group", "vector"
    ).withColumn("wanted_group", rival)
    neighbours = nearest_neighbours(points, k, unpack=unpack)
    return neighbours.selectExpr(
        "id AS pk_id", "match_id AS match_pk_id", "similarity", "rank"
    )


def cluster_posts(vectors: DataFrame, num_clusters: int = 11) -> DataFrame:
    """Assign each post a `cluster` within its technology, with its squared `distance` to the centroid."""
    return cluster_groups(
        materialize(vectors), "twitter_query", "pk_id", num_clusters
    ).drop("vector")


@job
def similar_posts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each English post, find the five most semantically similar posts about the rival technology.

    `similarity` is the exact cosine similarity of the two embeddings. Only nearby candidates are compared, so
    some true nearest neighbours may be missed.
    """
    encoder = Encoder(read_table(spark, data_dir, "word_vectors"))
    vectors = embed_posts(read_current_posts(spark, data_dir), encoder, packed=True)
    return closest_rival_posts(vectors, unpack=encoder.unpack)


@job
def post_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each technology's English posts into eleven topics, matching its number of manually defined classes.

    Runs k-means on the posts' unit vectors. Returns one row per post that has a vector, with its `cluster` and
    squared `distance` to the centroid; the closest posts are the most representative.
    """
    return cluster_posts(_load_post_vectors(spark, data_dir))


def _load_post_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return embed_posts(
        read_current_posts(spark, data_dir),
        Encoder(read_table(spark, data_dir, "word_vectors")),
    )
