"""Tests for per-task memory usage in passage deduplication."""

from tests.llm.support import create_corpus_df, generate_words, text_of
from tickerloom.llm import first_sources
from tickerloom.llm.substring_dedup import remove_repeated_passages
from tickerloom.operators.batches import small_batches


def test_verifier_batch_size_is_bounded_in_external_session(spark, monkeypatch):
    def check_and_split_batches(batches, column):
        for batch in batches:
            if batch.nbytes > 5 * 2**20:
                raise MemoryError(
                    f"A batch of {batch.nbytes} bytes reached the verifier."
                )
            yield from small_batches([batch], column)

    monkeypatch.setattr(first_sources, "small_batches", check_and_split_batches)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Pad the synthetic words so that a small number of documents exceeds 20 MB in total.
    text = text_of([word.ljust(1000, "x") for word in generate_words("heavy", 100)])
    deduped_df = remove_repeated_passages(
        create_corpus_df(session, enumerate([text] * 220))
    )
    removed_counts = deduped_df.orderBy("doc_id").select("n_removed_words").collect()
    assert [count for (count,) in removed_counts] == [0] + [100] * 219
