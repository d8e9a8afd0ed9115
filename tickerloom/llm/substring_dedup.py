"""Remove passages that are exact or near duplicates of text in an earlier document.

1. Compute compact windows, which give the MinHash of every passage-length subsequence under a few
   hash functions.
2. Match each window to the first window in the corpus with the same signature, so a passage in a
   million documents produces a million matches rather than one for every pair.
3. Run an interval join per document pair, keeping the spans where the windows of enough hash
   functions cover a common subsequence.
4. Verify these candidate spans against the source blocks they reference.
5. Join the still unmatched word runs on signature and fingerprint so that no exact duplicate is
   missed, since the first document with a signature may share only that one shingle.
6. Keep a span pending while earlier documents contain enough of its shingles for more words to be
   removed. Any such source must contain one of the span's rarest shingles, called probes. Repeat
   steps 3 and 4 against increasingly large sets of documents containing a probe, until the span is
   resolved or all have been compared. Comparisons run in tiles, so nothing is stored or shuffled
   per pair.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tickerloom.llm.alignment import (
    BLOCK_WORDS,
    PASSAGE_SCHEMA,
    PassageSettings,
    cut_out,
    probe_shingles,
)
from tickerloom.llm.columns import (
    with_struct_fields,
    hash_to_uniform,
    let,
    temp_column_name,
    text_bytes,
    text_or_empty,
    split_on_whitespace,
)
from tickerloom.llm.compact_windows import compact_windows
from tickerloom.llm.first_sources import verify_excerpts
from tickerloom.llm.passage_tiles import build_text_records, verify_in_tiles
from tickerloom.llm.shared_runs import find_shared_runs
from tickerloom.llm.shared_shingles import (
    find_repeated_shingle_positions,
    collect_shingle_sets,
    find_shared_shingles,
)
from tickerloom.llm.shared_windows import find_shared_windows
from tickerloom.llm.staging import (
    Materializer,
    materialize,
    with_hash_joins,
    working_tables,
)
from tickerloom.llm.tasks import explode_hashes, number_lists, map_rows, plain_values
from tickerloom.operators.keyed import aggregate_by_key, with_membership_flag
from tickerloom.session import configure_session

# Each round checks this many times as many sources as the previous one; the last checks the rest.
_ROUND_GROWTH_FACTOR = 16


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove duplicate passages from ``text``, and add ``passages`` and ``n_removed_words``.

    Words are split on ASCII whitespace and compared with A-Z lowercased. Every run of ``min_words``
    words that occurs in a document with a lower id is removed, along with any near duplicates found.
    Candidate recall is about 97% for the shortest, least similar near duplicates. The first
    occurrence is kept. ``passages`` gives word positions in the original text, with source and
    similarity.

    Duplicates within a document, or between rows with the same id, are kept, so duplicate rows get
    the same result. Rows with a null id or a null, empty or short text are left unchanged.
    """
    configure_session(docs.sparkSession)
    match_col = temp_column_name()
    result_col = temp_column_name()
    matches = col(match_col)
    result = col(result_col)
    passages_df = _find_passages(docs, settings).select(struct("*").alias(match_col))
    join_condition = (col("doc_id") == matches["doc_id"]) & (
        xxhash64("text") == matches["text_hash"]
    )
    removal_expr = map_rows(
        lambda: cut_out,
        f"text binary, passages array<{PASSAGE_SCHEMA}>, removed long",
        when(matches.isNotNull(), text_bytes()),
        matches["passages"],
        values_of=plain_values,
    )
    output_struct = struct(
        coalesce(result["text"].cast("string"), col("text")).alias("text"),
        coalesce(result["passages"], array()).alias("passages"),
        coalesce(result["removed"], lit(0)).alias("n_removed_words"),
    )
    joined_df = docs.join(passages_df, join_condition, "left").withColumn(
        result_col, removal_expr
    )
    return with_struct_fields(joined_df, output_struct).drop(match_col, result_col)


def _find_passages(docs: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return the duplicate ``passages`` for each ``doc_id`` and ``text_hash`` that has any."""
    texts = docs.select(col("doc_id").cast("long"), "text")
    with working_tables(docs.sparkSession) as stage:
        with working_tables(docs.sparkSession) as stage_temp:
            verified_df = _verify_first_occurrences(texts, settings, stage_temp)
            with working_tables(docs.sparkSession) as stage_step:
                exact_matches_df = _find_remaining_exact_matches(
                    verified_df, settings, with_hash_joins(stage_step)
                )
                matches_df = with_hash_joins(stage)(
                    _explode_passages(verified_df).unionByName(exact_matches_df)
                )
            with working_tables(docs.sparkSession) as stage_step:
                shared = find_shared_shingles(verified_df, stage_step)
                empty_passages = array().cast(f"array<{PASSAGE_SCHEMA}>")
                positions_df = find_repeated_shingle_positions(
                    verified_df, shared
                ).withColumn("known", empty_passages)
                pending_df = with_hash_joins(stage)(
                    _update_pending(positions_df, matches_df, settings)
                )
                if pending_df.isEmpty():
                    return materialize(_collect_passages_by_text(matches_df))
                probe_hashes = shared.among(
                    pending_df.select(explode("probes").alias("hash"))
                )
                probes_df = stage(
                    collect_shingle_sets(
                        verified_df, probe_hashes, _ROUND_GROWTH_FACTOR**2
                    )
                )
            probe_docs_df = with_membership_flag(
                probes_df, "is_open", pending_df.select("doc_id").distinct()
            )
            records_df = stage(
                build_text_records(
                    texts, verified_df.select("doc_id", "windows"), probe_docs_df
                )
            )
        near_match_dfs = _find_remaining_near_matches(
            records_df, probes_df, pending_df, settings, stage
        )
        return materialize(
            _collect_passages_by_text(
                reduce(DataFrame.unionByName, near_match_dfs, matches_df)
            )
        )


def _verify_first_occurrences(
    texts: DataFrame, settings: PassageSettings, stage: Materializer
) -> DataFrame:
    """Verify texts that share a window against the first document containing each signature."""
    with working_tables(texts.sparkSession) as stage_temp:
        with working_tables(texts.sparkSession) as stage_step:
            all_windows_df = compact_windows(
                texts, settings.width, settings.min_tokens, settings.functions
            )
            windows_df = stage_temp(
                find_shared_windows(stage_step(all_windows_df), settings, stage_step)
            )
        excerpts_df = _extract_excerpts(
            texts, windows_df.select("doc_id", inline("requests")), stage_temp
        )
        return stage(
            _verify_candidates(
                texts, excerpts_df, windows_df.drop("requests"), settings
            )
        )


def _explode_passages(verified_df: DataFrame) -> DataFrame:
    return verified_df.select(
        "doc_id", "text_hash", explode("passages").alias("passage")
    )


def _collect_passages_by_text(matches_df: DataFrame) -> DataFrame:
    return matches_df.groupBy("doc_id", "text_hash").agg(
        collect_set("passage").alias("passages")
    )


def _extract_excerpts(
    texts: DataFrame, requests_df: DataFrame, stage: Materializer
) -> DataFrame:
    """Collect the source blocks for each document's candidates, extracting each block only once."""
    offsets_df = stage(
        requests_df.groupBy("source_id").agg(collect_set("offset").alias("offsets"))
    )

    sources_df = texts.withColumnRenamed("doc_id", "source_id").join(
        offsets_df, "source_id"
    )
    sources_df = sources_df.withColumn("source_hash", xxhash64("text"))
    blocks_expr = let(split_on_whitespace(text_or_empty()), _slice_requested_blocks)
    blocks_df = stage(
        sources_df.select("source_id", "source_hash", inline(blocks_expr))
    )
    excerpt = struct("source_id", "source_hash", "first", "last", "offset", "words")
    by_document = requests_df.join(blocks_df, ["source_id", "offset"]).groupBy("doc_id")
    return by_document.agg(sort_array(collect_set(excerpt)).alias("excerpts"))


def _slice_requested_blocks(all_words: Column) -> Column:
    def slice_block(offset: Column) -> Column:
        content = array_join(F.slice(all_words, offset + 1, lit(BLOCK_WORDS)), " ")
        return struct(offset.alias("offset"), content.cast("binary").alias("words"))

    return transform("offsets", slice_block)


def _verify_candidates(
    texts: DataFrame,
    excerpts_df: DataFrame,
    windows_df: DataFrame,
    settings: PassageSettings,
) -> DataFrame:
    """Join each text to its excerpts and windows, and verify its candidate spans."""
    candidates_df = texts.join(windows_df.join(excerpts_df, "doc_id", "left"), "doc_id")
    text_columns = {"text_hash": xxhash64("text"), "text": text_bytes()}
    return verify_excerpts(candidates_df.withColumns(text_columns), settings)


def _find_remaining_exact_matches(
    verified_df: DataFrame, settings: PassageSettings, stage: Materializer
) -> DataFrame:
    """Return a minimum-length passage for each unmatched run that occurs in an earlier document."""
    unmatched_df = verified_df.select("doc_id", "text_hash", inline("leftovers"))
    query_signatures_df = stage(
        unmatched_df.filter("asks").select("signature").distinct()
    )
    unmatched_df = stage(
        unmatched_df.join(query_signatures_df, "signature", "left_semi")
    )
    unmatched_df = stage(find_shared_runs(unmatched_df, stage))
    runs_df = explode_hashes(unmatched_df.drop("text_hash", "asks"), "prints", "print")
    queries_df = explode_hashes(
        unmatched_df.filter("asks").drop("asks"), "prints", "print"
    )
    join_keys = ["signature", "print"]
    start = col("place")
    earliest = F.min(struct("doc_id", "place")).alias("source")
    sources_df = aggregate_by_key(
        runs_df, join_keys, earliest, count("*").alias("uses")
    ).filter(col("uses") > 1)
    end = start + settings.min_words
    passage = struct(start, end, "source.doc_id", "source.place", lit(1))
    duplicates_df = queries_df.join(sources_df, join_keys).filter(
        col("source.doc_id") < col("doc_id")
    )
    return duplicates_df.select(
        "doc_id", "text_hash", passage.cast(PASSAGE_SCHEMA).alias("passage")
    )


def _find_remaining_near_matches(
    records_df: DataFrame,
    held: DataFrame,
    pending_df: DataFrame,
    settings: PassageSettings,
    stage: Materializer,
) -> list[DataFrame]:
    """Verify pending texts against earlier documents in rounds, and return each round's passages.

    Large near-duplicate clusters are resolved in the small early rounds. Only texts that resemble
    few or none of the documents containing their probes have to be compared with all of them.
    """
    source_shingles_df = held.select(
        col("doc_id").alias("source_id"), explode("held").alias("shingle")
    )
    match_dfs: list[DataFrame] = []
    for round_filter in _build_round_filters(held):
        with working_tables(records_df.sparkSession) as stage_temp:
            queries_df = (
                stage_temp(_remaining_probes(pending_df, match_dfs, settings))
                if match_dfs
                else pending_df
            )
            probes_df, sources_df = _explode_probes(
                queries_df
            ), source_shingles_df.filter(round_filter)
            round_records_df = records_df.withColumn("source_id", col("doc_id")).filter(
                round_filter | col("is_open")
            )
            round_records_df = round_records_df.drop("source_id", "is_open")
            match_dfs.append(
                stage(
                    verify_in_tiles(
                        round_records_df, probes_df, sources_df, settings, stage_temp
                    )
                )
            )
    return match_dfs


def _remaining_probes(
    pending_df: DataFrame, match_dfs: list[DataFrame], settings: PassageSettings
) -> DataFrame:
    """Return the remaining ``probes``, recomputing them only for texts with new passages."""
    matches_df = reduce(DataFrame.unionByName, match_dfs)
    join_keys = ["doc_id", "text_hash"]
    updated_df = _update_pending(
        pending_df.join(matches_df, join_keys, "left_semi"), matches_df, settings
    )
    return (
        pending_df.join(matches_df, join_keys, "left_anti")
        .unionByName(updated_df)
        .select("doc_id", "probes")
    )


def _update_pending(
    pending_df: DataFrame, matches_df: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Add ``matches_df`` to the ``known`` passages, and keep the texts that still have ``probes``."""
    known_passages = concat("known", coalesce("passages", array()))
    pending_df = pending_df.filter(
        size("place") >= int(settings.similarity * settings.min_tokens)
    )
    joined_df = pending_df.join(
        _collect_passages_by_text(matches_df), ["doc_id", "text_hash"], "left"
    ).withColumn("known", known_passages)
    probes = map_rows(
        lambda: partial(probe_shingles, settings),
        "array<long>",
        *map(col, ("place", "uses", "shingle", "known.start", "known.end")),
        values_of=number_lists,
    )
    return (
        joined_df.drop("passages")
        .withColumn("probes", probes)
        .filter(size("probes") > 0)
    )


def _explode_probes(pending_df: DataFrame) -> DataFrame:
    return pending_df.select("doc_id", explode("probes").alias("shingle"))


def _build_round_filters(held: DataFrame) -> list[Column]:
    """Build filters that split the sources into rounds of increasing size.

    The first round is sized to sample only a few sources of the most common shingle. Only a
    ``frequent`` shingle can occur in enough documents to require a second round.
    """
    frequent_df = held.select(explode("frequent").alias("shingle"))
    max_doc_freq = (
        frequent_df.groupBy("shingle").count().agg(F.max("count")).first()[0] or 0
    )
    filters = []
    remaining_filter = lit(True)
    fraction = 1 / _ROUND_GROWTH_FACTOR
    while max_doc_freq * fraction >= _ROUND_GROWTH_FACTOR:
        filters.append(remaining_filter & (hash_to_uniform("source_id") >= fraction))
        remaining_filter = hash_to_uniform("source_id") < fraction
        fraction = fraction / _ROUND_GROWTH_FACTOR
    return [remaining_filter, *reversed(filters)]
