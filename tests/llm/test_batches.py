from entrylens.llm import batches

MAX_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def compute_long_text_lengths(session):
    texts_df = session.range(2000, numPartitions=1).selectExpr(
        "repeat('word ', 2000) AS text"
    )
    return batches.with_computed_columns(
        texts_df, [batches.text_of("text")], lambda text: (len(text),), "length long"
    )


def test_arrow_batch_size_is_bounded_for_long_texts(spark, monkeypatch):
    session = spark.newSession()
    oversized_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        batches,
        "slices",
        lambda batch: oversized_count.add(batch.nbytes > 5 * 2**20) or [batch],
    )
    assert compute_long_text_lengths(session).groupBy("length").count().collect() == [
        (10_000, 2000)
    ]
    assert oversized_count.value == 0


def test_preserves_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_SETTING, "12345678")
    compute_long_text_lengths(session)
    assert session.conf.get(MAX_BATCH_BYTES_SETTING) == "12345678"
