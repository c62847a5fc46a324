"""Deduplicate runs of consecutive lines across a corpus, using only built-in Spark functions.

Each line is hashed, as is each n-gram of consecutive lines. Winnowing (Schleimer, Wilkerson and
Aiken, 2003) selects the minimum n-gram hash in each window as a fingerprint. Two identical runs
that span a full window must share a fingerprint at the same offset, so only fingerprints need to be
compared.

Each fingerprint match is expanded into every surrounding run of the guaranteed match length.
Identical runs are grouped, and all but the earliest in each group are removed. Fingerprints are at
most one window apart, so the expanded runs overlap and fully cover any longer duplicate. No step
compares the members of a group pairwise.

A single line can be a whole paragraph. A run that is shorter than a window but meets the minimum
word count therefore gets its own fingerprint, and is grouped in the same way without expansion.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.functions.sqltext import quoted
from rowcast.llm.corpus import documents, deduplicate_by_key
from rowcast.llm.joins import join_by_doc_id, join_group_aggregates
from rowcast.session import checkpoint, scratch_table

_LINES = "split(text, '\n', -1)"
_WHITESPACE = " \t\r\f\v"

_LETTERS = r"\p{L}\p{M}\p{N}"
# Kana and ideographs are written without spaces, so each character counts as a word.
_WORD = rf"[[{_LETTERS}]&&[^\x{{3040}}-\x{{9FFF}}]]++|[{_LETTERS}]"

# Whole lines with this many words rarely repeat by chance.
MIN_WORDS = 8


def remove_repeated_runs(
    docs: DataFrame, gram: int = 2, window: int = 2, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove repeated runs of lines and return (doc_id, text, n_lines, n_removed, removed_lines).

    A line is removed if it belongs to a run that also starts earlier, either in a document with a
    lower id or in the same document. The run must have at least ``gram + window - 1`` lines, or at
    least ``min_words`` words in any number of lines. The first occurrence of a line is always kept.
    Words are sequences of letters, marks and digits. Lines are trimmed and compared by 64-bit hash.
    Blank lines neither count towards a run nor break it, and are never removed.

    The result has one row per document. ``removed_lines`` holds zero-based line numbers in the
    original text. A null text stays null and has no lines. A document whose lines are all removed
    is kept with empty text.

    Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the maximum text.
    Other columns are ignored. Empty input returns no rows.
    """
    docs = documents(docs)
    marked_docs = join_by_doc_id(
        docs, _find_repeated_lines(docs, gram, window, min_words)
    )
    return _drop_marked_lines(marked_docs).selectExpr(
        "doc_id",
        "text",
        "coalesce(array_size(lines), 0) AS n_lines",
        "coalesce(array_size(removed_lines), 0) AS n_removed",
        "coalesce(removed_lines, array()) AS removed_lines",
    )


def strip_repeated_runs(
    docs: DataFrame,
    gram: int = 2,
    window: int = 2,
    length_column: str | None = None,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Remove repeated runs like ``remove_repeated_runs``, but preserve the input columns.

    Documents left with only whitespace after the removal are dropped. If ``length_column`` exists,
    it is updated to the new character count wherever the text changed.
    """
    docs = deduplicate_by_key(docs)
    rows = docs.selectExpr("bigint(doc_id) AS doc_id", "struct(*) AS row")
    text = F.expr("string(row.text) AS text")
    removals = _find_repeated_lines(
        rows.select("doc_id", text), gram, window, min_words
    )
    marked_docs = join_by_doc_id(rows, removals).select("*", text)
    updated_row = F.col("row").withField("text", F.col("text"))
    if length_column in docs.columns:
        length = F.length("text").cast(docs.schema[length_column].dataType)
        updated_row = updated_row.withField(quoted(length_column), length)
    output_row = F.when(F.isnull("removed_lines"), F.col("row")).otherwise(updated_row)
    return (
        _drop_marked_lines(marked_docs)
        .select(F.explode(F.array(output_row)).alias("row"), "removed_lines")
        .filter(f"removed_lines IS NULL OR btrim(row.text, '{_WHITESPACE}\n') != ''")
        .select("row.*")
    )


def _find_repeated_lines(
    docs: DataFrame, gram: int, window: int, min_words: int
) -> DataFrame:
    """Return the sorted ``removed_lines`` for each document that has lines to remove."""
    if gram < 1 or window < 1 or min_words < 1:
        raise ValueError(
            "A gram needs a line, a window needs a gram, and a run needs a word."
        )
    with scratch_table(
        compute_fingerprints(docs, gram, window, min_words), "line-fingerprints"
    ) as fingerprints:
        duplicates = (
            fingerprints.groupBy("fingerprint")
            .agg(F.count("*").alias("n_rows"))
            .filter("n_rows > 1")
        )
        runs = checkpoint(
            _expand_matches(
                join_group_aggregates(fingerprints, duplicates, "fingerprint"),
                gram + window - 1,
            )
        )
    first_occurrences = (
        runs.groupBy("run")
        .agg(F.min("place").alias("earliest"), F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    return (
        join_group_aggregates(runs, first_occurrences, "run")
        .filter("place > earliest")
        .select("place.doc_id", F.explode("line_nos").alias("line_no"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("line_no")).alias("removed_lines"))
    )


def compute_fingerprints(
    docs: DataFrame, gram: int, window: int, min_words: int = MIN_WORDS
) -> DataFrame:
    """Fingerprint each document's winnowed n-grams and short runs of at least ``min_words`` words.

    Returns (doc_id, position, fingerprint, context). ``position`` is an index into the non-blank
    lines. ``context`` lists (hash, line_no, n_words) for the fingerprinted lines and, for an
    n-gram, up to ``window - 1`` lines on either side. ``n_words`` is capped at ``min_words``, since
    a higher count would not affect the result.
    """
    min_words_pattern = f"^(?:[^{_LETTERS}]*+(?>{_WORD})){{{min_words}}}+"
    n_words = f"if(line RLIKE r'{min_words_pattern}', {min_words}, regexp_count(line, r'{_WORD}'))"
    hashed_lines = f"""
        filter(
            transform({_LINES}, (line, line_no) -> if(
                btrim(line, '{_WHITESPACE}') = '',
                NULL,
                named_struct(
                    'hash', xxhash64(btrim(line, '{_WHITESPACE}')),
                    'line_no', line_no,
                    'n_words', {n_words}))),
            line -> line IS NOT NULL)"""
    line_hashes = ", ".join(f"lines[at + {offset}].hash" for offset in range(gram))
    # Negate the position so that ties for the minimum hash resolve to the rightmost n-gram.
    grams = f"""
        transform({_index_range(f"size(lines) - {gram - 1}")},
            at -> named_struct('hash', xxhash64({line_hashes}), 'back', -at))"""
    window_grams = ", ".join(f"grams[at + {offset}]" for offset in range(window))
    min_positions = f"""
        array_distinct(transform({_index_range(f"size(grams) - {window - 1}")},
            at -> -array_min(array({window_grams})).back))"""
    context_start = f"greatest(at - {window - 1}, 0)"
    gram_fingerprints = f"""
        transform({min_positions}, at -> named_struct(
            'position', at,
            'fingerprint', grams[at].hash,
            'context', slice(lines, {context_start} + 1, at - {context_start} + {gram + window - 1})))"""
    run_fingerprints = (
        _min_word_run_fingerprints(n_lines, min_words)
        for n_lines in range(1, gram + window - 1)
    )
    # Exploding a single-element array stops Spark from re-evaluating the expression at each use.
    return (
        docs.filter("text IS NOT NULL")
        .selectExpr("doc_id", f"explode(array({hashed_lines})) AS lines")
        .selectExpr("*", f"explode(array({grams})) AS grams")
        .selectExpr(
            "doc_id",
            f"inline(concat({', '.join([gram_fingerprints, *run_fingerprints])}))",
        )
    )


def _min_word_run_fingerprints(n_lines: int, min_words: int) -> str:
    """Build SQL that fingerprints runs of ``n_lines`` lines with at least ``min_words`` words.

    A run is skipped if it meets the minimum without its first line and also without its last,
    because those two shorter runs already cover it.
    """
    lines = [f"lines[at + {offset}]" for offset in range(n_lines)]
    n_words = " + ".join(f"{line}.n_words" for line in lines)
    max_boundary_words = f"greatest({lines[0]}.n_words, {lines[-1]}.n_words)"
    starts = f"""
        filter({_index_range(f"size(lines) - {n_lines - 1}")},
            at -> {n_words} >= {min_words} AND {n_words} - {max_boundary_words} < {min_words})"""
    # Include the line count in the hash so a run does not match the n-gram at the same position.
    hashes = ", ".join(f"{line}.hash" for line in lines)
    return f"""
        transform({starts}, at -> named_struct(
            'position', at,
            'fingerprint', xxhash64({n_lines}, {hashes}),
            'context', slice(lines, at + 1, {n_lines})))"""


def _index_range(count: str) -> str:
    """Build SQL for the indices 0 to ``count - 1``, or an empty array if ``count <= 0``."""
    return f"if({count} > 0, sequence(0, {count} - 1), array())"


def _expand_matches(matches: DataFrame, run_length: int) -> DataFrame:
    """Return (run, place, line_nos) for every run of ``run_length`` lines around a matched n-gram.

    Short runs fingerprinted for their word count have fewer lines and are not expanded.
    """
    starts = f"sequence(0, greatest(size(context) - {run_length}, 0))"
    lines = f"explode(transform({starts}, at -> slice(context, at + 1, {run_length}))) AS lines"
    return matches.selectExpr("doc_id", lines).selectExpr(
        "xxhash64(lines.hash) AS run",
        "struct(doc_id, lines[0].line_no AS line_no) AS place",
        "lines.line_no AS line_nos",
    )


def _drop_marked_lines(marked_docs: DataFrame) -> DataFrame:
    retained_indices = "array_except(sequence(0, size(lines) - 1), removed_lines)"
    retained_text = (
        f"array_join(transform({retained_indices}, line_no -> lines[line_no]), '\n')"
    )
    text = F.expr(f"if(removed_lines IS NULL, text, {retained_text})")
    return marked_docs.selectExpr("*", f"explode(array({_LINES})) AS lines").withColumn(
        "text", text
    )
