"""Clusters near-duplicates: circulant MinHash LSH finds candidates and exact Jaccard verifies them.

Only the connected components are needed, so already connected pairs are never compared:

1. Exact duplicates are represented by the document with the lowest id.
2. Each bucket member is compared with the bucket's lowest-id member. A cluster of true duplicates
   needs one comparison per member, regardless of its size.
3. A bucket that still spans multiple components is *open*. Members with too few frequent shingles
   to meet the threshold are pruned, which removes documents that only quote a shared passage and
   copies edited beyond the threshold. A pruned member can only match through a rare shingle, so it
   is compared with the few documents that share one.
4. The remaining members are compared with a growing number of pivots until no bucket is open.

The result is the same as comparing all pairs in every bucket. Buckets are only counted, using
partial aggregation, and joined from materialized tables, so adaptive query execution can split
skewed ones.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.llm.documents import repartition_if_small, sanitize_text
from tallyward.llm.minhash import SimilarityConfig
from tallyward.operators.graphs import connected_components
from tallyward.sources.workspace import Store, materialize, scratch_tables

# First-pass comparison quota per member of an open bucket, and its growth factor per pass.
_INITIAL_QUOTA = 2
_QUOTA_GROWTH = 8
# Extra comparisons added to every bucket's quota, since this many cost less than another pass.
_FREE_PAIRS = 200
# Maximum document frequency of a rare shingle; all pairs of its documents fit in _FREE_PAIRS.
_FEW_HOLDERS = 20
_PARITY_WORDS = 8


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle width
    forms a single shingle. ``component_id`` is the lowest id in the connected component, and
    ``kept`` marks that document.

    Null or blank texts match nothing. Rows with the same id count as one document, with the matches
    of all its texts. Rows with a null id are not compared: they are kept and have a null component.
    Empty input gives an empty result.
    """
    texts = repartition_if_small(docs).select("doc_id", sanitize_text().alias("text"))
    with scratch_tables(docs.sparkSession) as store:
        sketched = texts.select(
            "doc_id",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            similarity.sketch(F.col("text")).alias("sketch"),
        )
        sketches = store(sketched.select("doc_id", "digest", "sketch.*"))
        comparable = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        exact_duplicates = store(
            _find_duplicates_by_key(
                comparable.select("digest", "doc_id"), "digest", store
            )
        )
        representatives = comparable.join(
            exact_duplicates, ["doc_id", "digest"], "left_anti"
        )
        bucket_members = representatives.select(
            F.explode("buckets").alias("bucket"), "doc_id"
        )
        candidates = store(_find_duplicates_by_key(bucket_members, "bucket", store))

        search = _LinkSearch(texts, candidates, similarity, store)
        components = search.components(
            exact_duplicates.selectExpr("first_id AS src", "doc_id AS dst")
        )
        clustered = _with_component(sketches.select("doc_id", "n_shingles"), components)
        return materialize(
            clustered.selectExpr(
                "doc_id",
                "n_shingles",
                "component AS component_id",
                "doc_id <=> component AS kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``near_duplicate_groups`` cluster, with all the columns of ``docs``.

    If rows share a retained id, keep one whose text sorts first. All rows with a null id are kept.
    """
    retained_ids = (
        near_duplicate_groups(docs, similarity).filter("kept").select("doc_id")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        retained_ids, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    deduplicated = (
        rows.withColumn("place", row_number).filter("place = 1").select("row.*")
    )
    return deduplicated.union(docs.filter("doc_id IS NULL"))


def _find_duplicates_by_key(rows: DataFrame, key: str, store: Store) -> DataFrame:
    """Return rows that share their ``key`` with a lower id, adding the lowest as ``first_id``."""
    id_ranges = rows.groupBy(key).agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last")
    )
    duplicate_keys = store(id_ranges.filter("first_id < last").drop("last"))
    return rows.join(duplicate_keys, key).filter("doc_id != first_id")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add each document's current ``component``, defaulting to its own ``doc_id``."""
    labelled = rows.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return labelled.withColumn("component", F.coalesce("component", "doc_id"))


class _LinkSearch:
    """Finds enough verified edges within LSH buckets to determine the connected components."""

    def __init__(
        self,
        texts: DataFrame,
        candidates: DataFrame,
        similarity: SimilarityConfig,
        store: Store,
    ):
        self.similarity = similarity
        self.store = store
        self.followers = candidates
        candidate_ids = candidates.select(
            F.explode(F.array("doc_id", "first_id")).alias("doc_id")
        )
        self.texts = store(
            texts.join(
                store(candidate_ids.distinct()), "doc_id", "left_semi"
            ).distinct()
        )

    def components(self, known_edges: DataFrame) -> DataFrame:
        """Return each connected ``node`` with its ``component``, excluding component roots."""
        star_pairs = self.followers.selectExpr("first_id AS src", "doc_id AS dst")
        edges = self._confirm(self.store(star_pairs.distinct()))
        components = connected_components(edges.unionByName(known_edges)).filter(
            "node != component"
        )

        # Skip each bucket's lowest-id member, which has already been compared with all the others.
        members = self.store(
            self._open(self.followers.select("bucket", "doc_id"), components)
        )
        members = self._narrowed(members)
        member_cols = members.columns
        for iteration in count():
            if members.isEmpty():
                return components
            members = self.store(self._with_pivots(members, components, iteration))
            pairs = self.store(self._pivot_pairs(members))
            if not pairs.isEmpty() and not (edges := self._confirm(pairs)).isEmpty():
                components = self._merged(components, edges.select("between.*"))
            members = members.filter("NOT is_pivot").select(*member_cols)

    def _confirm(self, pairs: DataFrame) -> DataFrame:
        """Keep the ``pairs`` whose ``src`` and ``dst`` meet the threshold by exact Jaccard."""
        with_texts = pairs
        for endpoint in ("src", "dst"):
            with_texts = with_texts.join(
                self.texts.toDF(endpoint, f"{endpoint}_text"), endpoint
            )
        is_similar = self.similarity.confirmed(F.col("src_text"), F.col("dst_text"))
        compared_pairs = self.store(
            with_texts.select(*pairs.columns, is_similar.alias("similar"))
        )
        return compared_pairs.filter("similar").drop("similar")

    def _merged(self, components: DataFrame, edges: DataFrame) -> DataFrame:
        """Merge the ``components`` connected by ``edges`` and return the updated assignments."""
        component_mapping = connected_components(edges).filter("node != component")
        remapped = components.join(
            component_mapping.toDF("component", "moved"), "component", "left"
        )
        return self.store(
            component_mapping.union(
                remapped.select("node", F.coalesce("moved", "component"))
            )
        )

    def _open(
        self, members: DataFrame, components: DataFrame, *agg_exprs: Column
    ) -> DataFrame:
        """Return members of buckets spanning multiple components, with per-bucket ``agg_exprs``.

        ``n_members`` is the bucket size, and ``n_pairs`` counts its pairs that are not yet connected.
        """
        members = self.store(_with_component(members, components))
        open_buckets = (
            members.groupBy("bucket", "component")
            .agg(F.count("*").cast("double").alias("n"))
            .groupBy("bucket")
            .agg(
                F.sum("n").alias("n_members"),
                F.expr("(sum(n) * sum(n) - sum(n * n)) / 2").alias("n_pairs"),
            )
            .filter("n_pairs > 0")
        )
        if agg_exprs:
            open_buckets = open_buckets.join(
                members.groupBy("bucket").agg(*agg_exprs), "bucket"
            )
        return members.join(self.store(open_buckets), "bucket")

    def _narrowed(self, members: DataFrame) -> DataFrame:
        """Prune members that cannot match, adding the set ``size`` and overlap bound (``reach``).

        Only shingles shared with another component can contribute to a new edge. In an LSH bucket,
        ``reach`` counts the frequent ones, each of which flips one bit of the member's ``parity``.
        Documents sharing a rare shingle get their own bucket (``circle``), in which ``reach``
        counts all shared shingles.
        """
        doc_components = members.select("doc_id", "component").distinct()
        hashes = self.similarity.shingle_hashes(F.col("text"))
        shingle_sets = self.texts.join(doc_components, "doc_id").select(
            "doc_id", "component", hashes.alias("set")
        )
        shingles = self.store(shingle_sets).select(
            "doc_id",
            "component",
            F.size("set").alias("size"),
            F.explode("set").alias("shingle"),
        )
        shingle_stats = shingles.groupBy("shingle").agg(
            F.expr("min(component) < max(component) AS is_shared"),
            F.when(F.count("*") <= _FEW_HOLDERS, F.bit_xor(F.xxhash64("doc_id"))).alias(
                "circle"
            ),
        )
        bit_mask = F.expr("if(circle IS NULL, shiftleft(1L, int(shingle & 63)), 0)")
        word_index = F.pmod(F.shiftright("shingle", 6), F.lit(_PARITY_WORDS))
        parity = (
            F.bit_xor(F.when(word_index == n, bit_mask).otherwise(0))
            for n in range(_PARITY_WORDS)
        )
        doc_stats = self.store(
            shingles.join(self.store(shingle_stats.filter("is_shared")), "shingle")
            .groupBy("doc_id")
            .agg(
                F.min("size").cast("long").alias("size"),
                F.count("*").alias("n_shared"),
                F.count_if(F.isnull("circle")).alias("reach"),
                F.array(*parity).alias("parity"),
                F.collect_set("circle").alias("circles"),
            )
        )
        max_overlap = F.col("reach")
        zero_parity = F.array_repeat(F.lit(0), _PARITY_WORDS)
        rare_shingle_members = doc_stats.select(
            F.explode("circles"), "doc_id", "size", "n_shared", zero_parity
        )
        lsh_members = members.join(doc_stats, "doc_id").select(
            "bucket", "doc_id", "size", max_overlap, "parity"
        )
        return lsh_members.union(rare_shingle_members).filter(
            self.similarity.reached(max_overlap, F.col("size"), max_overlap)
        )

    def _with_pivots(
        self, members: DataFrame, components: DataFrame, iteration: int
    ) -> DataFrame:
        """Return open-bucket members whose overlap bound suffices for the bucket's smallest set.

        ``is_pivot`` marks the member with the largest margin over the threshold, which is the
        easiest to match, plus a sample of the others. Within a pass the sampling hash depends only
        on the id, so different buckets generate the same candidate pairs.
        """
        max_overlap = F.col("reach")
        size = F.col("size")
        percent = self.similarity.percent
        margin = F.struct((100 + percent) * max_overlap - percent * size, "doc_id")
        agg_exprs = F.min(size).alias("least"), F.max(margin).alias("best")
        open_members = self._open(members, components, *agg_exprs)
        quota = float(_INITIAL_QUOTA * _QUOTA_GROWTH**iteration)
        sample_value = F.pmod(
            F.xxhash64("doc_id", F.lit(iteration)), F.lit(1 << 52)
        ) / (1 << 52)
        is_sampled = (
            sample_value * F.col("n_pairs") < quota * F.col("n_members") + _FREE_PAIRS
        )
        return open_members.filter(
            self.similarity.reached(max_overlap, size, F.col("least"))
        ).withColumn("is_pivot", is_sampled | F.expr("doc_id = best.doc_id"))

    def _pivot_pairs(self, members: DataFrame) -> DataFrame:
        """Return pivot-member pairs ``between`` components whose overlap bound meets the threshold.

        The Hamming distance between two parity bitmaps is a lower bound on the size of the sets'
        symmetric difference (the bitmap filter of Sandes, Teodoro and Melo, 2020). This prunes
        pairs of copies that were edited in different places.
        """
        pairs = members.filter("is_pivot").alias("a").join(members.alias("b"), "bucket")
        hamming_sql = " + ".join(
            f"bit_count(a.parity[{n}] ^ b.parity[{n}])" for n in range(_PARITY_WORDS)
        )
        max_overlap = F.least(
            "a.reach", "b.reach", F.expr(f"(a.reach + b.reach - ({hamming_sql})) div 2")
        )

        def order_endpoints(col_name: str) -> list[Column]:
            pair_cols = f"a.{col_name}", f"b.{col_name}"
            return [
                F.least(*pair_cols).alias("src"),
                F.greatest(*pair_cols).alias("dst"),
            ]

        return (
            pairs.filter("a.component != b.component")
            .filter(
                self.similarity.reached(max_overlap, F.col("a.size"), F.col("b.size"))
            )
            .select(
                *order_endpoints("doc_id"),
                F.struct(*order_endpoints("component")).alias("between"),
            )
            .distinct()
        )
