"""Merkle manifest of a corpus: one root digest for the whole corpus and a short inclusion proof per document.

Each source has a Merkle tree over its documents, ordered by id. The roots of these trees, the
subroots, are the leaves of a top-level tree. Every digest is a SHA-256 in lowercase hex, and a parent's
digest is the hash of its children's concatenated hex digests. Texts are read once and never shuffled.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwave.functions.text import quote_identifier
from basketwave.llm import words
from basketwave.llm.ordering import with_exclusive_prefix_sum
from basketwave.llm.time_forward import OWN_PLACE, STEP_END, Forest, MerkleSweeps
from basketwave.operators.joins import join_on, disable_broadcast
from basketwave.sources.folders import Location, materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


@dataclass(frozen=True)
class Manifest:
    """The materialized Merkle trees of a corpus, created by :func:`build_manifest`."""

    fields: tuple[str, ...]
    documents: Forest
    sources: Forest

    def save(self, path: str) -> None:
        """Write the trees to a new directory. ``manifest.json``, which contains the root, is written last."""
        forests = {"documents": self.documents, "sources": self.sources}
        for name, forest in forests.items():
            for band_idx, band_df in enumerate(forest.bands):
                band_df.write.parquet(f"{path}/{name}/{band_idx}")
        band_counts = {name: len(forest.bands) for name, forest in forests.items()}
        metadata = {
            "root": self.root(),
            "fields": self.fields,
            "sweeps": asdict(self.documents.sweeps),
            "bands": band_counts,
        }
        Location.at(
            self.documents.bands[0].sparkSession, f"{path}/manifest.json"
        ).write_text(json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a manifest written by :meth:`save`."""
        metadata = json.loads(Location.at(spark, f"{path}/manifest.json").read_text())
        forests = {
            name: Forest(
                MerkleSweeps(**metadata["sweeps"]),
                [spark.read.parquet(f"{path}/{name}/{n}") for n in range(num_bands)],
            )
            for name, num_bands in metadata["bands"].items()
        }
        return cls(tuple(metadata["fields"]), **forests)

    def root(self) -> str | None:
        """Return the root digest of the corpus, or ``None`` if it is empty."""
        root_row = self.sources.roots().first()
        return root_row and root_row.digest

    def subroots(self) -> DataFrame:
        """Return each ``source`` and its ``subroot``. Compare these across manifests to find the sources that differ."""
        return self.documents.roots().toDF("source", "subroot")

    def proofs(self) -> DataFrame:
        """Return one row per document: doc_id, source, leaf, subroot, root and proof.

        The proof has one step per level, from the leaf through the subroot to the root. Each step holds the
        concatenated sibling digests ``before`` and ``after`` the node. Check it with :func:`compute_root_from_proof`.
        """
        return self._proofs().drop("shown_leaf")

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify a copy of the corpus, returning :meth:`proofs` with ``folded_root`` and ``verified`` added.

        The root is recomputed from the leaf of the row in ``docs`` with the same id (null-safe). If several
        rows match, an unchanged one is used, or else the one with the smallest leaf digest. A document missing
        from ``docs`` has a null ``folded_root`` and is not verified.
        """
        actual_df = docs.select(
            words.doc_id().cast("string").alias("name"),
            leaf_digest(self.fields).alias("digest"),
        )
        actual_df = materialize(actual_df, "shown-leaves")
        distinct_digests_df = actual_df.distinct().withColumn(
            "unchanged", F.col("digest")
        )
        min_digests_df = actual_df.groupBy("name").agg(
            F.min("digest").alias("smallest")
        )
        leaves_df = join_on(
            self.documents.leaves(),
            disable_broadcast(distinct_digests_df),
            ["name", "digest"],
            "left",
            null_safe=True,
        )
        leaves_df = join_on(
            leaves_df,
            disable_broadcast(min_digests_df),
            ["name"],
            "left",
            null_safe=True,
        )
        proofs_df = self._proofs(
            leaves_df.withColumn("note", F.coalesce("unchanged", "smallest"))
        )
        recomputed_df = proofs_df.withColumn(
            "folded_root", compute_root_from_proof(F.col("shown_leaf"), F.col("proof"))
        ).drop("shown_leaf")
        return recomputed_df.withColumn(
            "verified", F.col("folded_root").eqNullSafe(F.col("root"))
        )

    def differences(self, docs: DataFrame) -> DataFrame:
        """Return each doc_id whose rows in ``docs`` differ from the manifest, with its ``change`` type.

        The type is 'added' if the id only gained rows (including duplicates), 'removed' if it only lost rows,
        and 'changed' otherwise. Null is treated as a regular id. Only digests are shuffled.
        """
        actual_df = docs.select(
            words.doc_id(), leaf_digest(self.fields), F.lit(1).alias("rows")
        )
        combined_df = actual_df.union(
            self.documents.leaves().selectExpr("bigint(name)", "digest", "-1")
        )
        deltas_df = (
            combined_df.groupBy("doc_id", "leaf")
            .agg(F.sum("rows").alias("gained"))
            .filter("gained != 0")
        )
        change_expr = "CASE WHEN min(gained) > 0 THEN 'added' WHEN max(gained) < 0 THEN 'removed' ELSE 'changed' END"
        return deltas_df.groupBy("doc_id").agg(F.expr(change_expr).alias("change"))

    def hashes_to(self, root: str | None) -> bool:
        """Return whether the stored leaves hash to a trusted ``root``, recomputing all internal nodes.

        :meth:`differences` trusts the stored leaves, so use this to detect a document modified along with its leaf.
        """
        return (
            _build_merkle_trees(
                self._stored_leaves(), self.fields, self.documents.sweeps
            ).root()
            == root
        )

    def updated(self, docs: DataFrame, removed: DataFrame | None = None) -> "Manifest":
        """Return a new manifest with upserts and deletes applied, reading only the texts in ``docs``.

        Rows in ``docs`` replace all existing rows with the same id, in any source, and existing rows with a
        doc_id in ``removed`` are deleted. Null is treated as a regular id, and unknown or duplicate ids are
        allowed. The result is the same as running :func:`build_manifest` on the updated corpus.
        """
        upserts_df = materialize(_hash_leaves(docs, self.fields), "delivered-leaves")
        upsert_ids_df = upserts_df.select("doc_id")
        stale_ids_df = (
            (
                upsert_ids_df
                if removed is None
                else upsert_ids_df.union(removed.select(words.doc_id()))
            )
            .distinct()
            .toDF("gone")
        )
        retained_df = self._stored_leaves().join(
            disable_broadcast(stale_ids_df), F.expr("doc_id <=> gone"), "left_anti"
        )
        return _build_merkle_trees(
            retained_df.union(upserts_df), self.fields, self.documents.sweeps
        )

    def _stored_leaves(self) -> DataFrame:
        return self.documents.leaves().selectExpr(
            "tree", "bigint(name) AS doc_id", "digest AS leaf"
        )

    def _proofs(self, leaves_df: DataFrame | None = None) -> DataFrame:
        source_proofs_df = self.sources.proofs(
            self.sources.roots().selectExpr("tree", "'' AS proof", "digest AS heading")
        )
        proof_suffixes_df = source_proofs_df.selectExpr(
            "name AS tree", "proof", "concat_ws(' ', digest, heading) AS heading"
        )
        steps = F.array_remove(F.split("proof", STEP_END), "")
        return self.documents.proofs(proof_suffixes_df, leaves_df).select(
            F.col("name").cast("long").alias("doc_id"),
            F.col("tree").alias("source"),
            F.col("digest").alias("leaf"),
            F.substring_index("heading", " ", 1).alias("subroot"),
            F.substring_index("heading", " ", -1).alias("root"),
            F.transform(steps, _split_siblings).alias("proof"),
            F.col("note").alias("shown_leaf"),
        )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    arity: int = 3,
    band_height: int = 8,
) -> Manifest:
    """Hash every row of ``docs`` and materialize Merkle trees with up to ``arity`` children per node.

    A trailing partial group, even a single node, is hashed like any other, and the root of a single-leaf tree
    is that leaf. Sources are ordered by their UTF-8 bytes; null is a separate source and sorts first. Null ids
    sort last within a source. Rows with equal ids, including exact duplicates, are separate leaves ordered by
    digest. Texts are hashed without truncation, and an empty text hashes differently from null. Columns not
    in ``fields`` are ignored, and empty input produces a manifest with no root or proofs.

    ``band_height`` is the number of tree levels a task processes per pass and does not affect the result.
    """
    return _build_merkle_trees(
        _hash_leaves(docs, fields), fields, MerkleSweeps(arity, band_height)
    )


def _hash_leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    return docs.select(
        F.col("source").cast("string").alias("tree"),
        words.doc_id(),
        leaf_digest(fields),
    )


def _build_merkle_trees(
    leaves_df: DataFrame, fields: Sequence[str], sweeps: MerkleSweeps
) -> Manifest:
    ranked_df = with_exclusive_prefix_sum(
        materialize(leaves_df, "leaves"),
        "position",
        F.lit(1),
        ["doc_id", "leaf"],
        ["tree"],
    )
    document_forest = Forest.grow(
        ranked_df.selectExpr("*", "string(doc_id) AS name", "leaf AS digest"), sweeps
    )

    sort_key_expr = "coalesce(concat('x', hex(tree)), 'null') AS bytes"
    subroots_df = document_forest.roots().selectExpr(
        "'' AS tree", "tree AS name", "digest", sort_key_expr
    )
    source_forest = Forest.grow(
        with_exclusive_prefix_sum(subroots_df, "position", F.lit(1), ["bytes"]), sweeps
    )
    return Manifest(tuple(fields), document_forest, source_forest)


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return a row's leaf digest.

    Fields are encoded as '<UTF-8 byte length>:<value>', or '-' if null, so distinct rows never serialize identically.
    """
    values = (F.col(quote_identifier(name)).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    ).alias("leaf")


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda digest, step: F.sha2(
            F.concat(step["before"], digest, step["after"]), 256
        ),
    )


def concat_proof_digests(proof: Column) -> Column:
    """Concatenate all digests of a proof into one string, level by level and left to right."""
    return F.array_join(
        F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""
    )


def _split_siblings(step: Column) -> Column:
    before, after = (F.substring_index(step, OWN_PLACE, side) for side in (1, -1))
    return F.struct(before.alias("before"), after.alias("after"))
