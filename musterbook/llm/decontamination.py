"""Detect benchmark passages in training documents using winnowing.

Both sides hash their word k-grams and keep the minimum of every ``span`` consecutive hashes
(Schleimer, Wilkerson and Aiken, 2003). Two texts that share ``k + span - 1`` words therefore share
a fingerprint. Each fingerprint matched by the join is expanded to the word windows around it, and
those are compared as text, so no match is missed and hash collisions cause no false positives. Only
DataFrame functions are used, and no text is shuffled unless the benchmark is very large.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each item is
split into sliding windows of ``window`` words; a shorter item is one window. Null and empty texts
have no words and match nothing. Items that share an id count as one, and a null id is treated as
the empty string. Duplicate documents each get an output row. An empty benchmark matches nothing.
"""

import string
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    explode,
    expr,
    lit,
    posexplode,
    posexplode_outer,
    split,
    struct,
    translate,
    xxhash64,
)

from musterbook.llm.columns import select_id_and_text, text_or_empty, with_row_struct
from musterbook.llm.workspace import stage
from musterbook.operators.rows import repeat_rows

WINDOW_SIZE = 10
KGRAM_SIZE = 5
BROADCAST_THRESHOLD_BYTES = 32 << 20
_BYTES_PER_ROW = 64
_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    gram: int = KGRAM_SIZE,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return one row per document: ``doc_id, n_words, n_hit, items, hits, contaminated``.

    ``benchmark`` has ``item_id`` and ``text``. ``hits`` lists the matched windows as ``start`` and
    ``end`` word offsets; ``n_hit`` counts the words they cover; ``items`` lists the matched item
    ids as sorted strings. A smaller ``gram`` gives fewer fingerprints but more false candidates to
    verify; the result is the same. The benchmark tables are broadcast if their estimated size is
    at most ``broadcast_bytes``; otherwise a shuffle join is used.
    """
    reports = _build_contamination_reports(
        docs, benchmark, window, gram, broadcast_bytes
    )
    return repeat_rows(reports, "copies", "copy", ["document"]).selectExpr(
        "doc_id", "n_words", "n_hit", "items", "hits", "n_hit > 0 AS contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    gram: int = KGRAM_SIZE,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Drop documents that contain any benchmark window, preserving all input columns."""
    reports = _build_contamination_reports(
        docs, benchmark, window, gram, broadcast_bytes
    )
    contaminated = stage(reports.filter("n_hit > 0").select("document"))
    contaminated = _with_join_hint(
        contaminated, contaminated.count() * _BYTES_PER_ROW <= broadcast_bytes
    )
    keyed_docs = with_row_struct(docs).select(_document_key(), "row")
    return keyed_docs.join(contaminated, "document", "left_anti").select("row.*")


def winnow(texts: DataFrame, schemes: Column) -> DataFrame:
    """Fingerprint the ``words`` column, returning one row per fingerprint and ``k, span`` scheme.

    A ``fingerprint`` is the minimum hash of the ``span`` k-grams beginning at word ``start``. It
    also covers the next ``span - 1`` start positions, unless they have their own. A text too short
    to fingerprint keeps one row, with a null ``start``.
    """
    # Use a separate projection per step, or a lambda would recompute its input for each element.
    return (
        texts.select("*", posexplode(schemes).alias("scheme_no", "scheme"))
        .select(*texts.columns, "scheme_no", "scheme.*")
        .withColumn("grams", _map_sliding_windows("xxhash64", "words", "k"))
        .withColumn("minima", _map_sliding_windows("array_min", "grams", "span"))
        .select("*", posexplode_outer("minima").alias("start", "fingerprint"))
        .filter("""coalesce(fingerprint != get(minima, start - 1), true)
            OR fingerprint <=> get(minima, start - span)""")
        .drop("grams", "minima")
    )


def _build_contamination_reports(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int, broadcast_bytes: int
) -> DataFrame:
    """Return the benchmark matches and number of ``copies`` for each distinct ``document``."""
    if min(window, gram) < 1:
        raise ValueError("window and gram must be positive")
    windows = stage(_build_benchmark_windows(benchmark, window))
    size_bytes = f"sum(octet_length(phrase) + octet_length(item) + {_BYTES_PER_ROW})"
    lengths, size_bytes = windows.selectExpr("collect_set(length)", size_bytes).first()
    use_broadcast = (size_bytes or 0) <= broadcast_bytes
    schemes = _build_winnowing_schemes(lengths or [window], gram)
    benchmark_fingerprints = stage(
        winnow(windows.selectExpr("split(phrase, ' ') AS words"), schemes)
        .filter("start = 0 AND array_contains(lengths, size(words))")
        .selectExpr("fingerprint", "true AS shared")
        .distinct()
    )

    # Keep one row for every document, even without a match, so its text is tokenized only once.
    doc_fingerprints = winnow(
        select_id_and_text(docs).select(_document_key(), _words()), schemes
    )
    candidates = (
        doc_fingerprints.selectExpr(
            "document",
            "size(words) AS n_words",
            "scheme_no = 0 AND coalesce(start, 0) = 0 AS opens",
            "fingerprint",
            "start",
            "span",
            "lengths",
            "slice(words, start + 1, span - 1 + array_max(lengths)) AS context",
        )
        .join(
            _with_join_hint(benchmark_fingerprints, use_broadcast),
            "fingerprint",
            "left",
        )
        .filter("shared OR opens")
    )
    matches = (
        candidates.select(
            "document",
            "n_words",
            "opens",
            posexplode_outer(_expand_fingerprint_windows()),
        )
        .selectExpr(
            "document", "n_words", "opens AND coalesce(pos, 0) = 0 AS opens", "col.*"
        )
        .join(_with_join_hint(windows, use_broadcast), "phrase", "left")
        .filter("item IS NOT NULL OR opens")
    )
    hit_expr = (
        "IF(item IS NULL, NULL, named_struct('start', start, 'end', start + length))"
    )
    return (
        matches.groupBy("document")
        .agg(
            expr("count_if(opens) AS copies"),
            expr("CAST(max(n_words) AS long) AS n_words"),
            expr("sort_array(collect_set(item)) AS items"),
            expr(f"sort_array(collect_set({hit_expr})) AS hits"),
        )
        .withColumns(
            {"doc_id": col("document.doc_id"), "n_hit": _count_covered_words()}
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select(text_or_empty("item_id").alias("item"), text_or_empty())
    return (
        items.select("item", _words())
        .withColumn("length", expr(f"greatest(1, least(size(words), {window}))"))
        .select(
            "item",
            "length",
            explode(_map_sliding_windows("", "words", "length")).alias("phrase"),
        )
        .withColumn("phrase", array_join("phrase", " "))
        .distinct()
    )


def _build_winnowing_schemes(lengths: Sequence[int], gram: int) -> Column:
    """Build one scheme per k-gram size, with the widest span that detects all its window lengths."""
    lengths_by_k = defaultdict(list)
    for length in sorted(lengths):
        lengths_by_k[min(length, gram)].append(length)
    schemes = (
        struct(lit(k), lit(k_lengths[0] - k + 1), lit(k_lengths))
        for k, k_lengths in lengths_by_k.items()
    )
    return array(*schemes).cast("array<struct<k: int, span: int, lengths: array<int>>>")


def _expand_fingerprint_windows() -> Column:
    """Expand a matched fingerprint to candidate windows. Truncation at the text's end is harmless."""
    return expr(
        """IF(shared, flatten(transform(sequence(0, span - 1), step ->
            transform(lengths, length -> named_struct(
                'start', start + step,
                'phrase', array_join(slice(context, step + 1, length), ' '))))), NULL)"""
    )


def _count_covered_words() -> Column:
    return expr("""aggregate(hits, named_struct('words', 0L, 'reach', 0),
            (seen, hit) -> named_struct(
                'words', seen.words + greatest(0, hit.end - greatest(hit.start, seen.reach)),
                'reach', greatest(seen.reach, hit.end)),
            seen -> seen.words)""")


def _map_sliding_windows(function: str, values: str, width: str) -> Column:
    """Apply ``function`` to each sliding window of ``width``; null if ``values`` is too short."""
    return expr(f"""IF(size({values}) < {width}, NULL, transform(
            sequence(1, size({values}) - {width} + 1),
            first -> {function}(slice({values}, first, {width}))))""")


def _words() -> Column:
    # Translating and then splitting on a single character is several times faster than a regex.
    replacements = string.ascii_lowercase + " " * len(_SEPARATORS)
    normalized = translate("text", string.ascii_uppercase + _SEPARATORS, replacements)
    return array_remove(split(normalized, " "), "").alias("words")


def _document_key() -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("digest")).alias("document")


def _with_join_hint(df: DataFrame, use_broadcast: bool) -> DataFrame:
    # Adaptive query execution splits skewed partitions in a sort-merge join.
    return df.hint("broadcast" if use_broadcast else "merge")
