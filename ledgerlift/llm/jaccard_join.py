"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Prefilter documents that have too many unique shingles to match any other document, and
   deduplicate identical shingle sets.
2. Sort each remaining set in one global order, rarest shingle first. Two similar sets must share
   a shingle in their *prefixes*, so each set is assigned to the cells (candidate buckets) of its
   prefix shingles. A shingle's cell is keyed by the smallest id of a set that contains it, so
   near-duplicates map to only a few cells.
3. Split the cells into bounded tiles, and find the similar pairs in each with a prefix tree.
4. Compute the connected components of the resulting similarity graph.

No step approximates or truncates. Shingles are compared by 64-bit hash, so a collision affects two
sets of a thousand shingles with a probability of about one in 10 ** 13.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, struct

from ledgerlift.llm.components import connected_components
from ledgerlift.llm.corpus import select_texts
from ledgerlift.llm.join_tiles import Tiling
from ledgerlift.llm.shingles import prefilter_candidates, shingle_set
from ledgerlift.operators.joins import lookup_join, skew_safe_join
from ledgerlift.operators.reshape import sums
from ledgerlift.runtime import materialize, scratch_scope


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    The block sizes bound memory usage per task and do not affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    block_sets: int = 256
    block_shingles: int = 2**18

    def __post_init__(self):
        if self.width < 1 or not 0 < self._fraction <= 1:
            raise ValueError(
                "shingles need a word or more, and the threshold must be in (0, 1]"
            )

    def components(self, documents: DataFrame, count_links: bool = False) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

        ``component_id`` is the smallest id in the row's connected component. ``count_links`` adds
        ``n_links``, the number of rows it is linked to. Counting compares every pair in a cluster
        of near-duplicates, which computing the components alone avoids.

        The threshold is inclusive. A text that is null or has no words has no shingles and no
        links. Rows that share an id are treated as one document with the union of their links; a
        row with a null id has no links and a null component. Texts are compared in full, other
        columns are ignored, and empty input returns an empty result.
        """
        texts = select_texts(documents)
        with scratch_scope() as retain:
            prefiltered = prefilter_candidates(texts, self.width, self._fraction)
            distinct_sets = materialize(_deduplicate_sets(prefiltered))
            ordered_sets = self._ordered_sets(texts, distinct_sets)
            tiling = Tiling(
                ordered_sets, self._fraction, self.block_sets, self.block_shingles
            )
            set_components = materialize(
                _components_by_digest(distinct_sets, tiling, count_links)
            )
            prefiltered = prefiltered.withColumn(
                "digest", expr("IF(doc_id IS NULL, NULL, digest)")
            )
            return retain(
                lookup_join(prefiltered, set_components, ["digest"], "left").selectExpr(
                    "doc_id",
                    "size AS n_shingles",
                    "coalesce(component, doc_id) AS component_id",
                    *(["coalesce(n_links, 0) AS n_links"] if count_links else []),
                )
            )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each component, preserving all columns.

        All rows with a null id are kept, as are texts without words that have distinct ids.
        """
        with scratch_scope() as retain:
            by_doc_id = (
                self.components(documents)
                .filter("doc_id IS NOT NULL")
                .groupBy("doc_id")
            )
            id_stats = by_doc_id.agg(
                expr("count(*) AS n"), expr("every(doc_id = component_id) AS stays")
            )
            duplicate_ids = retain(id_stats.filter("n > 1 OR NOT stays").drop("n"))
        keyed = documents.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
        deduplicated = lookup_join(keyed, duplicate_ids, ["doc_id"], "anti")
        if not duplicate_ids.filter("stays").isEmpty():
            repeated = lookup_join(
                keyed, duplicate_ids.filter("stays"), ["doc_id"], "semi"
            )
            one_per_id = repeated.groupBy("doc_id").agg(
                expr("min_by(row, array(row.text))")
            )
            deduplicated = deduplicated.union(one_per_id)
        return deduplicated.select("row.*")

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _ordered_sets(self, texts: DataFrame, distinct_sets: DataFrame) -> DataFrame:
        """Return the sets with a non-empty prefix, with shared ``shingles`` in global order."""
        numerator, denominator = self._fraction.as_integer_ratio()
        with scratch_scope() as retain:
            representatives = distinct_sets.selectExpr(
                "node AS doc_id", "set_id", "digest"
            )
            shingle_sets = materialize(
                lookup_join(texts, representatives, ["doc_id"], "inner")
                .withColumn("set", explode(array(shingle_set(col("text"), self.width))))
                .filter("set.digest = digest")
                .select("set_id", "set.shingles")
            )
            postings = shingle_sets.selectExpr("set_id", "explode(shingles) AS shingle")
            shared_shingles = materialize(
                postings.groupBy("shingle")
                .agg(count("*").alias("frequency"), F.min("set_id").alias("cell"))
                .filter("frequency > 1")
            )
            ordered = (
                skew_safe_join(postings, shared_shingles, ["shingle"], "inner")
                .groupBy("set_id")
                .agg(
                    expr(
                        "sort_array(collect_set(struct(frequency, shingle, cell))) AS shared"
                    )
                )
            )
            # Shingles unique to a set sort first, so they count toward its prefix length.
            min_overlap = f"({numerator} * size + {denominator - 1}) DIV {denominator}"
            return retain(
                lookup_join(ordered, distinct_sets.drop("digest"), ["set_id"], "inner")
                .withColumn("n_shared", expr("bigint(size(shared))"))
                .withColumn("prefix", expr(f"int(n_shared - {min_overlap} + 1)"))
                .filter("prefix > 0")
                .selectExpr(
                    *("set_id", "node", "size", "n_shared", "copies"),
                    "shared.shingle AS shingles",
                    "shared.frequency AS frequencies",
                    "array_distinct(slice(shared.cell, 1, prefix)) AS cells",
                )
            )


def _deduplicate_sets(prefiltered: DataFrame) -> DataFrame:
    """Return one row per distinct candidate set, with its smallest ``doc_id`` as ``node``."""
    return (
        prefiltered.filter("NOT alone AND doc_id IS NOT NULL")
        .groupBy("digest", "size")
        .agg(
            F.min("row").alias("set_id"),
            F.min("doc_id").alias("node"),
            count("*").alias("copies"),
        )
    )


def _components_by_digest(
    distinct_sets: DataFrame, tiling: Tiling, count_links: bool
) -> DataFrame:
    """Return the ``component`` of each ``digest`` and, optionally, its link count per row."""
    count_exprs = []
    if count_links:
        links = materialize(tiling.all_links())
        components = connected_components(links.select("node", "root"))
        distinct_sets = distinct_sets.join(
            links.groupBy("set_id").agg(*sums(["links"])), "set_id", "left"
        )
        count_exprs.append("copies - 1 + coalesce(links, 0) AS n_links")
    else:
        components = tiling.components()
    return lookup_join(distinct_sets, components, ["node"], "left").selectExpr(
        "digest", "coalesce(component, node) AS component", *count_exprs
    )
