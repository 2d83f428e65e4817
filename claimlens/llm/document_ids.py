"""An id of its own for every document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.sources.scratch import stored


def with_own_ids(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``id_col`` (a long) unique and not null; no text is lost.

    Rows that repeat both id and text become one, as do rows without an id that
    have the same text; a null text is an empty one. Where an id stands for several texts one of them keeps
    it. The others, and texts without an id, get ids above the greatest one.
    Only such rows move; all others stay as they are.
    """
    ids = docs.groupBy(id_col).agg(F.count(F.lit(1)).alias("n"))
    repeated = stored(ids.where(F.col(id_col).isNull() | (F.col("n") > 1)).select(id_col), "repeated-ids")
    if repeated.isEmpty():
        return docs
    named = docs.where(F.col(id_col).isNotNull())
    unclear = docs.where(F.col(id_col).isNull()).union(named.join(repeated, id_col, "left_semi").select(docs.columns))
    texts = unclear.withColumn("text_digest", F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    texts = stored(texts.dropDuplicates([id_col, "text_digest"]), "unclear-ids")
    keepers = texts.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.min("text_digest").alias("kept_digest"))
    judged = texts.join(keepers, id_col, "left").withColumn("keeps", F.coalesce(F.col("text_digest") == F.col("kept_digest"), F.lit(False)))
    greatest = docs.agg(F.coalesce(F.max(id_col), F.lit(-1))).first()[0]
    renamed = judged.where("not keeps").repartition("text_digest").sortWithinPartitions("text_digest", id_col)
    renamed = stored(renamed.withColumn(id_col, F.monotonically_increasing_id() + F.lit(greatest + 1)).select(docs.columns), "new-ids")
    return named.join(repeated, id_col, "left_anti").select(docs.columns).union(judged.where("keeps").select(docs.columns)).union(renamed)
