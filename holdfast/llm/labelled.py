"""Select labelled documents for training classifiers, either in full or as bounded, deterministic samples."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from holdfast.functions.sql import aliased_columns
from holdfast.llm.tasks import broadcast_if_small, text_bytes
from holdfast.operators.frames import create_local_df
from holdfast.workspace import materialise


def sample_by_hash(
    df: DataFrame, size: int, *columns: str, total: int | None = None
) -> DataFrame:
    """Return a deterministic sample of up to ``size`` rows, selected and ordered by a hash of ``columns``.

    The ``total`` rows are prefiltered to about twice ``size``; otherwise every task would emit its own top ``size``.
    """
    total = df.count() if total is None else total
    row_hash = xxhash64(*columns)
    return (
        df.filter(pmod(row_hash, lit(max(total, 1))) < 2 * size + 50)
        .orderBy(row_hash)
        .limit(size)
    )


@dataclass(frozen=True)
class LabelSample:
    """A stratified sample for labels 0 and 1: the sampled ``ids`` in random order, and the class ``totals``."""

    ids: tuple[list[int], list[int]]
    totals: tuple[int, int]

    @classmethod
    def draw(cls, docs: DataFrame, labels: DataFrame, per_class: int) -> LabelSample:
        """Sample at most ``per_class`` documents per label, by a hash of their id.

        ``labels`` has ``doc_id`` and ``label`` columns and is deduplicated. Labels that are not 0 or 1, that
        conflict with each other, or that have no match in ``docs`` are dropped.
        """
        matched_df = materialise(
            _consistent_labels(labels).join(
                docs.select("doc_id").hint("merge"), "doc_id", "left_semi"
            )
        )
        totals = matched_df.agg(
            *aliased_columns(zeros="count_if(label = 0)", ones="count_if(label = 1)")
        ).first()
        samples = (
            sample_by_hash(
                matched_df.filter(f"label = {label}"),
                per_class,
                "doc_id",
                total=totals[label],
            )
            for label in (0, 1)
        )
        negative_ids, positive_ids = (
            [row.doc_id for row in sample_df.collect()] for sample_df in samples
        )
        return cls((negative_ids, positive_ids), tuple(totals))

    @property
    def has_both_labels(self) -> bool:
        """Whether the sample contains at least one document of each class."""
        return all(self.ids)

    def select_from(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs``, joined with their ``label``."""
        rows = [(doc_id, label) for label, ids in enumerate(self.ids) for doc_id in ids]
        return docs.join(
            broadcast(
                create_local_df(docs.sparkSession, rows, "doc_id long, label int")
            ),
            "doc_id",
        )


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents with a valid label as ``(text, label, weight)``. Duplicate texts have a total weight of 1."""
    digests_df = docs.select("doc_id", xxhash64(text_bytes()).alias("digest"))
    counts_df = (
        digests_df.join(_consistent_labels(labels).hint("merge"), "doc_id")
        .groupBy("digest", "label", "doc_id")
        .count()
    )
    deduped_df = counts_df.groupBy("digest", "label").agg(
        *aliased_columns(doc_id="min(doc_id)", repeats="min_by(count, doc_id)")
    )
    weights_df = deduped_df.groupBy("doc_id", "label").agg(
        *aliased_columns(weight="1 / min(repeats)")
    )
    return (
        docs.select("doc_id", text_bytes().alias("text"))
        .join(broadcast_if_small(weights_df), "doc_id")
        .drop("doc_id")
    )


def _consistent_labels(labels: DataFrame) -> DataFrame:
    valid_df = labels.select(
        col("doc_id").cast("long"), col("label").cast("int")
    ).filter("label IN (0, 1)")
    return (
        valid_df.groupBy("doc_id")
        .agg(*aliased_columns(label="min(label)", other="max(label)"))
        .filter("label = other")
    )
