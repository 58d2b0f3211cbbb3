"""Size-limited, stratified sampling of labelled documents for training classifiers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundtally.llm.corpus import doc_id, hash_uniform, clean_text
from fundtally.operators.keyed import first_per_key, top_n_per_key

MAX_LABELS = 1_000


def collect_labelled_sample(
    documents: DataFrame,
    label: str,
    max_rows: int,
    max_bytes: int,
    labels: DataFrame | None = None,
) -> tuple[list[str], list]:
    """Collect a stratified sample of full texts and their labels, in deterministic pseudorandom order.

    `label` names a column of `documents` or, if given, of `labels`, a table with a `doc_id`. Each label gets
    an equal share of `max_rows` and `max_bytes`, so frequent labels do not displace rare ones. Rows with no
    id, label or text are excluded, and duplicate texts count once.
    """
    labelled_df = (
        (documents if labels is None else labels)
        .select(doc_id(), F.col(label).alias("label"))
        .dropna()
    )
    label_counts = dict(
        labelled_df.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(
            f"The column {label} has more than {MAX_LABELS} values, too many for a classifier."
        )
    if not label_counts:
        return [], []
    rows_per_label = max(1, max_rows // len(label_counts))
    bytes_per_label = max_bytes // len(label_counts)

    # The hash threshold downsamples ids before the shuffle; the ranking then enforces the strict row limit.
    sample_key = hash_uniform("doc_id")
    fractions = F.create_map(
        *[
            F.lit(item)
            for name, count in label_counts.items()
            for item in (name, 2 * rows_per_label / count)
        ]
    )
    candidates_df = labelled_df.filter(
        sample_key < fractions[F.col("label")]
    ).distinct()
    sampled_ids_df = F.broadcast(
        top_n_per_key(
            candidates_df, ["label"], [sample_key], rows_per_label, "place"
        ).drop("place")
    )
    if labels is None:
        texts_df = documents.select(
            doc_id(), clean_text(), F.col(label).alias("label")
        ).join(sampled_ids_df, ["doc_id", "label"])
    else:
        texts_df = documents.select(doc_id(), clean_text()).join(
            sampled_ids_df, "doc_id"
        )

    text_bytes = F.octet_length("text")
    texts_df = texts_df.filter(text_bytes.between(1, bytes_per_label)).withColumns(
        {"lot": sample_key, "digest": F.xxhash64("text")}
    )
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy("label").orderBy("lot", "digest")
    )
    deduplicated_df = first_per_key(texts_df, ["label", "digest"], ["lot"]).withColumn(
        "so_far", cumulative_bytes
    )
    sample = sorted(
        deduplicated_df.filter(F.col("so_far") <= bytes_per_label)
        .select("digest", "label", "text")
        .collect()
    )
    return [row.text for row in sample], [row.label for row in sample]
