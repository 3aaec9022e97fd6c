"""Near-duplicate detection with an exact Jaccard self-join on word shingles, using PartEnum.

1. Deduplicate identical sets, keeping the minimum ``doc_id`` as the representative.
2. Prune sets that have more signatures unique to them than a similar set could be missing.
3. Keep the rarest signatures of each remaining set, just enough that similar sets must share one.
4. Assign each set to a leader, the set that most of these signatures point to, and compare it with
   the leader and its other followers. This connects a large near-duplicate group in linear work.
5. Compare sets from different groups that still share a selected signature. If there are many, as
   with short texts wrapped around one long passage, also require them to share a rare shingle.

Comparisons run on blocks of bounded size and return a spanning forest rather than all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import candidates
from tarmac.llm.candidates import FINGERPRINT_COLUMNS
from tarmac.llm.components import find_connected_components
from tarmac.llm.corpus import read_table
from tarmac.llm.partenum import PartEnum, SingletonScheme
from tarmac.llm.ragged import from_blobs
from tarmac.llm.shingles import cluster_similar_sets
from tarmac.session import preferring
from tarmac.storage.scratch import ScratchSpace, MaterializedTable
from tarmac.workspace import checkpoint, checkpoint_with_metrics

BLOCK_SHINGLES = 1_000_000

# Fixed overhead added to each set's shingle count, which bounds the number of sets per block.
_SET_WEIGHT = 250
# A follower block is only paired with its leader, so it can be this many times smaller at almost
# no extra cost.
_FOLLOWER_BLOCKS = 16
# Counting signatures fills the executor heap, so keep the Arrow batches sent to Python small.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def find_duplicate_groups(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's minimum id).

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``, where ``words`` is the shingle length. Groups are the connected components of
    these links. No link is missed, regardless of group size. Shingles are compared by 64-bit hash.

    A text that is null or has no words has an empty set and matches nothing. Rows sharing an id are
    treated as one document, which can match through any of their texts. Rows with a null id are not
    compared and get a null component. Other columns are ignored. Empty input gives an empty result.
    """
    scheme = PartEnum(Fraction(threshold).limit_denominator(10**6))
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    spark = documents.sparkSession
    with ScratchSpace(spark) as scratch, preferring(spark, _SMALL_ARROW_BATCH_CONF):
        profiles = scratch.store(
            "profiles", candidates.profile_shingle_sets(texts, words, scheme)
        ).rows
        exact_duplicates = scratch.store(
            "copies", _build_exact_duplicate_edges(profiles, scratch)
        )

        texts, join_keys = texts.dropna(subset="doc_id"), [
            "doc_id",
            *FINGERPRINT_COLUMNS,
        ]
        candidate_ids = candidates.find_candidate_ids(
            texts, profiles.dropna(subset="doc_id"), words, scheme
        )
        canonical_ids = profiles.join(
            exact_duplicates.lookup(*join_keys), join_keys, "left_anti"
        ).select("doc_id")
        ids_to_compare = scratch.store(
            "suspects", candidate_ids.join(canonical_ids, "doc_id", "left_semi")
        )
        shingle_sets = candidates.serialize_shingle_sets(
            texts.join(ids_to_compare.lookup(), "doc_id", "left_semi"), words
        )
        shingle_sets = scratch.store("sets", shingle_sets.distinct()).rows

        edge_tables = [
            exact_duplicates,
            *_TiledSimilarityJoin(
                scratch, shingle_sets, scheme, block_shingles
            ).links(),
        ]
        groups = find_connected_components(edge_tables, scratch, "groups")
        profiles_with_groups = profiles.join(
            groups.lookup(), F.col("doc_id") == F.col("node"), "left"
        )
        component_id = F.coalesce("least", "doc_id").alias("component_id")
        return checkpoint(
            profiles_with_groups.select("doc_id", "n_shingles", component_id)
        )


def drop_near_duplicates(
    documents: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row with the minimum id from each group found by `find_duplicate_groups`.

    All columns are preserved, and rows with a null id are always kept.
    """
    is_canonical = F.col("doc_id") == F.col("component_id")
    is_repeated = F.col("count") > 1
    id_counts = (
        find_duplicate_groups(documents, words, threshold)
        .groupBy("doc_id", "component_id")
        .count()
    )
    id_counts, metrics = checkpoint_with_metrics(
        id_counts.dropna().filter(~is_canonical | is_repeated),
        count=F.count("*"),
        repeated=F.count_if(is_canonical),
    )
    affected_ids = MaterializedTable(id_counts, metrics["count"]).lookup("doc_id")
    rows = documents.select("doc_id", "text", F.struct("*").alias("document"))
    deduplicated = rows.join(affected_ids, "doc_id", "left_anti").select("document")
    if metrics["repeated"]:
        repeated_ids = MaterializedTable(
            id_counts.filter(is_canonical), metrics["repeated"]
        ).lookup("doc_id")
        rows_by_id = rows.join(repeated_ids, "doc_id", "left_semi").groupBy("doc_id")
        representatives = rows_by_id.agg(
            F.min_by("document", F.xxhash64("text")).alias("document")
        )
        deduplicated = deduplicated.union(representatives.select("document"))
    return deduplicated.select("document.*")


def _build_exact_duplicate_edges(
    profiles: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return an edge from each duplicate to the minimum id with the same set, plus its fingerprint."""
    non_empty = profiles.filter(F.col("n_shingles") > 0)
    id_ranges = non_empty.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min("doc_id").alias("target"), F.max("doc_id").alias("last")
    )
    duplicated_sets = scratch.store(
        "copied", id_ranges.filter(F.col("target") < F.col("last")).drop("last")
    )
    duplicates = non_empty.join(duplicated_sets.lookup(), FINGERPRINT_COLUMNS).filter(
        F.col("doc_id") != F.col("target")
    )
    return duplicates.select(
        "doc_id", *FINGERPRINT_COLUMNS, F.col("doc_id").alias("node"), "target"
    )


@dataclass(frozen=True)
class _TiledSimilarityJoin:
    """Groups ``sets`` that share rare signatures into tiles and compares them within each tile."""

    scratch: ScratchSpace
    sets: DataFrame
    scheme: PartEnum
    block_shingles: int

    def links(self) -> list[MaterializedTable]:
        """Return tables of ``(node, target)`` edges that connect all similar sets."""
        store = self.scratch.store
        rarest_signatures = candidates.select_rarest_signatures(
            self.sets, self.scheme, self.scratch
        )
        signatures = store("kept", rarest_signatures).rows
        initial_edges = store(
            "first links", self._compare(self._tiles_by_leader(signatures))
        )
        groups = find_connected_components([initial_edges], self.scratch, "groups")
        cross_group_postings = self._contested(signatures, groups)
        if cross_group_postings.count > self.block_shingles:
            candidate_sets = store(
                "crowd",
                self.sets.join(cross_group_postings.rows, "doc_id", "left_semi"),
            ).rows
            shingle_scheme = SingletonScheme(self.scheme.threshold)
            signatures = store(
                "kept",
                candidates.select_rarest_signatures(
                    candidate_sets, shingle_scheme, self.scratch
                ),
            ).rows
            cross_group_postings = self._contested(signatures, groups)
        if not cross_group_postings.count:
            return [initial_edges]
        return [
            initial_edges,
            store(
                "further links",
                self._compare(self._tiles_across_groups(cross_group_postings)),
            ),
        ]

    def _compare(self, tiles: DataFrame) -> DataFrame:
        """Return edges that connect the similar sets among the ``doc_ids`` of each ``tile``."""
        threshold = self.scheme.threshold

        def build_edges(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id")
            ids = tile["doc_id"].to_numpy()
            root_ids = ids[
                cluster_similar_sets(
                    *from_blobs(tile["shingles"], np.uint64), threshold
                )
            ]
            return pa.table(
                {"node": ids[ids != root_ids], "target": root_ids[ids != root_ids]}
            )

        tile_members = tiles.select("tile", F.explode("doc_ids").alias("doc_id"))
        sets_by_tile = tile_members.join(self.sets, "doc_id").groupBy("tile")
        return sets_by_tile.applyInArrow(build_edges, "node long, target long")

    def _tiles_by_leader(self, signatures: DataFrame) -> DataFrame:
        followers = signatures.groupBy("doc_id").agg(
            F.mode("first", deterministic=True).alias("home"),
            F.max("n_shingles").alias("size"),
        )
        blocks = self._in_blocks(followers, self.block_shingles // _FOLLOWER_BLOCKS + 1)
        tiles = blocks.groupBy(F.col("block").alias("tile"), "home")
        return tiles.agg(
            F.array_union(F.collect_list("doc_id"), F.array("home")).alias("doc_ids")
        )

    def _contested(
        self, signatures: DataFrame, groups: MaterializedTable
    ) -> MaterializedTable:
        """Return postings of signatures shared across groups, with the largest group as ``main``."""
        store = self.scratch.store
        group_sizes = store("group sizes", groups.rows.groupBy("least").count())
        postings = (
            signatures.join(groups.lookup(), F.col("doc_id") == F.col("node"), "left")
            .withColumn("group", F.coalesce("least", "doc_id"))
            .join(
                group_sizes.lookup(F.col("least").alias("group"), "count"),
                "group",
                "left",
            )
        )
        signature_stats = postings.groupBy("signature").agg(
            (F.min("group") < F.max("group")).alias("is_contested"),
            F.max(F.struct("count", "group"))["group"].alias("main"),
        )
        shared_signatures = store(
            "contested signatures", signature_stats.filter("is_contested")
        )
        if not shared_signatures.count:
            return shared_signatures
        cross_group_postings = postings.join(
            shared_signatures.lookup("signature", "main"), "signature"
        )
        return store(
            "contested",
            cross_group_postings.select(
                "signature", "doc_id", "n_shingles", "group", "main"
            ),
            bridges=F.approx_count_distinct(F.struct("group", "main")),
        )

    def _tiles_across_groups(
        self, cross_group_postings: MaterializedTable
    ) -> DataFrame:
        """Build a tile per block pair from the sets that share a signature across groups.

        Groups connected by shared signatures are co-located in the same blocks, with main groups
        separate from the rest, to reduce the number of block pairs. Comparisons within a main group
        are not repeated.
        """
        postings = cross_group_postings.rows.withColumn(
            "is_minor", F.col("group") != F.col("main")
        )
        group_edges = postings.select(
            F.col("group").alias("node"), F.col("main").alias("target")
        )
        group_edges = MaterializedTable(
            group_edges.distinct(), cross_group_postings.measured["bridges"]
        )
        clusters = find_connected_components(
            [group_edges], self.scratch, "clusters"
        ).lookup()
        members = (
            postings.groupBy("doc_id", "group")
            .agg(F.max("is_minor").alias("is_minor"), F.max("n_shingles").alias("size"))
            .join(clusters, F.col("group") == F.col("node"))
            .select("doc_id", "size", F.xxhash64("least", "is_minor").alias("home"))
        )
        members = self._in_blocks(members, self.block_shingles)
        blocks = self.scratch.store("blocks", members.select("doc_id", "block"))
        block_postings = self.scratch.store(
            "present",
            postings.join(blocks.lookup(), "doc_id")
            .groupBy("signature", "block", "is_minor")
            .agg(
                F.collect_list("doc_id").alias("ids"),
                F.min("group").alias("low"),
                F.max("group").alias("high"),
            ),
        ).rows
        block_pairs = (
            block_postings.filter("is_minor")
            .alias("one")
            .join(block_postings.alias("other"), "signature")
            .filter("one.block <= other.block OR NOT other.is_minor")
            .filter("one.low != other.high OR one.high != other.low")
        )
        tile_id = F.xxhash64(F.sort_array(F.array("one.block", "other.block"))).alias(
            "tile"
        )
        doc_ids = F.array_distinct(
            F.flatten(F.collect_list(F.concat("one.ids", "other.ids")))
        )
        return block_pairs.groupBy(tile_id).agg(doc_ids.alias("doc_ids"))

    def _in_blocks(self, members: DataFrame, target_size: int) -> DataFrame:
        """Add a ``block`` key by salting ``home`` to a total ``size`` of about ``target_size``."""
        members = self.scratch.store("members", members).rows
        weight = F.col("size") + _SET_WEIGHT
        with_split_count = self.scratch.splitter(members, "home", weight, target_size)
        salt = F.pmod(F.xxhash64("doc_id"), "pieces")
        return with_split_count(members).withColumn("block", F.xxhash64("home", salt))


def near_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Group the corpus documents at a Jaccard threshold of 0.85 on four-word shingles."""
    return find_duplicate_groups(
        read_table(spark, corpus, "documents"), words=4, threshold=0.85
    )
