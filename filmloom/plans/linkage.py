"""Record linkage between the two film sources: fuzzy title matching and entity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    isnull,
    sequence,
    when,
    year,
)

from filmloom.functions.names import normalize_title
from filmloom.operators.components import connected_components
from filmloom.operators.edit_join import edit_distance_join
from filmloom.operators.skew import lookup_join, many_to_many_join
from filmloom.plans.audit import unmatched_records
from filmloom.plans.wiki import IMDB_ID_PATTERN
from filmloom.workspace import materialize, stage

MIN_TITLE_LENGTH = 5
MAX_YEAR_GAP = 1


def _comparable_titles(df: DataFrame, position_col: str) -> DataFrame:
    normalized = normalize_title(col("title")).alias("text")
    titles = df.select(
        position_col, "title", year("release_date").alias("year"), normalized
    )
    return materialize(titles).filter(
        f"year IS NOT NULL AND length(text) >= {MIN_TITLE_LENGTH}"
    )


def title_match_candidates(films: DataFrame, metadata: DataFrame) -> DataFrame:
    """Find all metadata rows with a similar title and year for each record unmatched by id."""
    years = sequence(col("year") - MAX_YEAR_GAP, col("year") + MAX_YEAR_GAP)
    unmatched = _comparable_titles(unmatched_records(films, metadata), "record_no")
    unmatched = unmatched.withColumn("block", explode(years))
    candidates = _comparable_titles(metadata, "row_no").withColumnRenamed(
        "year", "block"
    )
    wiki_titles = unmatched.withColumnsRenamed({"text": "probe", "title": "title_wiki"})
    kaggle_titles = candidates.withColumnsRenamed(
        {"text": "target", "title": "title_kaggle"}
    )
    year_gap = F.abs(col("year") - col("block")).alias("year_gap")
    matched = stage(
        edit_distance_join(unmatched, candidates).join(wiki_titles, ["block", "probe"])
    )
    join_key = concat_ws(" ", "block", "target")
    sides = matched.withColumn("key", join_key), kaggle_titles.withColumn(
        "key", join_key
    ).drop("block")
    return many_to_many_join(*sides, "key", spread_by=["record_no"]).select(
        "record_no", "row_no", "title_wiki", "title_kaggle", "edit_distance", year_gap
    )


def _identity_nodes(films: DataFrame, metadata: DataFrame) -> DataFrame:
    """Union both sources, nulling malformed imdb_ids and adding a source-specific ``key``.

    The key is the page URL or metadata id, falling back to a value unique to the row.
    """
    valid_imdb_id = when(
        col("imdb_id").rlike(rf"\A{IMDB_ID_PATTERN}\z"), col("imdb_id")
    )
    wiki_nodes = films.selectExpr(
        "record_no",
        "imdb_id",
        "coalesce('url ' || nullif(url, ''), 'record ' || record_no) AS key",
    )
    metadata_nodes = metadata.selectExpr(
        "row_no", "imdb_id", "coalesce('id ' || id, 'row ' || row_no) AS key"
    )
    return wiki_nodes.unionByName(metadata_nodes, allowMissingColumns=True).withColumn(
        "imdb_id", valid_imdb_id
    )


def identity_clusters(films: DataFrame, metadata: DataFrame) -> DataFrame:
    """Assign each film record and metadata row to a cluster linked by shared ids and page URLs.

    Each key is represented by its lowest imdb_id, so the connected components search only covers
    the few ids that share a key with another id.
    """
    members = materialize(_identity_nodes(films, metadata))
    representatives = members.groupBy("key").agg(
        coalesce(F.min("imdb_id"), "key").alias("node")
    )
    member_nodes = materialize(
        lookup_join(members, representatives, "key", spread_by=["record_no", "row_no"])
    )
    components = connected_components(member_nodes.select("imdb_id", "node").dropna())
    clustered = lookup_join(
        member_nodes, components, "node", "left", spread_by=["record_no", "row_no"]
    )
    clustered = clustered.withColumn("cluster", coalesce("component", "node"))
    cluster_stats = clustered.groupBy("cluster").agg(
        F.min("record_no").alias("first_record_no"),
        F.min("row_no").alias("first_row_no"),
        count("*").alias("n_members"),
        count_distinct("imdb_id").alias("n_imdb_ids"),
    )
    return lookup_join(
        clustered, cluster_stats, "cluster", spread_by=["record_no", "row_no"]
    ).select(
        when(isnull("row_no"), "wiki").otherwise("metadata").alias("source_name"),
        coalesce("record_no", "row_no").alias("source_no"),
        *cluster_stats.columns[1:],
    )
