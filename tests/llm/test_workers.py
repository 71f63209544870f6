import pyarrow as pa
from pyspark.sql import functions as F

from starloom.llm.workers import BATCH_BYTES_SETTING, prepare_text_workers


def test_limits_arrow_batch_size_without_splitting_texts(spark):
    def get_text_lengths(batches):
        for batch in batches:
            yield pa.record_batch(
                {"lengths": [[len(text) for text in batch["text"].to_pylist()]]}
            )

    session = spark.newSession()
    prepare_text_workers(session)
    text_length = F.when(F.col("id") == 200, 6_000_000).otherwise(50_000)
    texts_df = session.range(201, numPartitions=1).select(
        F.repeat(F.lit("x"), text_length).alias("text")
    )
    *batches, last_batch = (
        row.lengths
        for row in texts_df.mapInArrow(
            get_text_lengths, "lengths array<bigint>"
        ).collect()
    )
    assert batches and all(sum(lengths) < 4 << 20 for lengths in batches)
    assert (sum(map(len, [*batches, last_batch])), last_batch[-1]) == (201, 6_000_000)


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "1000")
    prepare_text_workers(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "1000"
