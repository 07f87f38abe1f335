"""Deleting repeated runs of lines, found by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

A window is the shortest run of lines from a given one that has ``min_words`` words, and its fingerprint is its
smallest line hash. Any repeated run of that many words holds a whole window, so all its copies select the same line.
Each fingerprint is joined with its first position only, never with all others, and the match is extended both ways.
Everything is done with built-in functions.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from epilake.llm.expressions import let
from epilake.llm.groups import with_group_aggregates
from epilake.storage.scratch import materialize

MIN_WORDS = 50

# A text is known by its id and its hash, so rows that share an id are not mixed up.
_TEXT_KEY = ("doc_id", "version")
_TRIM_CHARS = " \t\r\f\v"


def find_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of at least ``min_words`` words that repeat lines of a smaller ``doc_id``, or earlier ones of their text.

    The columns are ``doc_id``, the text's hash as ``version``, and ``first_line`` and ``last_line``, counted from 0.
    A long run comes as overlapping parts, since each fingerprint is extended only as far as the next takes over.
    """
    seeds = materialize(
        _extend_seed_matches(_fingerprints(docs, min_words), "hash"), "line_matches"
    )
    # A common line may first occur in other company. The windows that its first position leaves unmatched get a
    # second try, keyed by all their lines, so that no repeat is lost and no group is compared pair by pair.
    unmatched = F.filter(
        "windows",
        lambda window: (window["start"] < F.col("first_line"))
        | (window["end"] > F.col("last_line")),
    )
    others = _extend_seed_matches(
        seeds.withColumn("window_hash", F.explode(unmatched["content"])), "window_hash"
    )
    matches = seeds.unionByName(others.drop("window_hash"))
    return matches.filter(F.col("is_later") & (F.col("n_words") >= min_words)).select(
        *_TEXT_KEY, "first_line", "last_line"
    )


def delete_repeated_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, column: str = "deleted_lines"
) -> DataFrame:
    """Delete the ``repeated_runs`` from each whole ``text``, and add their sorted line numbers as ``column``.

    Lines are compared without the white space around them. Blank lines are passed over, and go only if they lie inside
    a run. The first copy of every line stays, and a text that is repeated whole becomes empty.

    Null and empty texts, and rows without an id, are unchanged. Rows with the same id and text are one document and get
    the same result; different texts under one id are ordered by their hash. A column of that name is replaced and
    all others are kept. An empty table stays empty.
    """
    numbers = find_repeated_runs(docs, min_words).select(
        *_TEXT_KEY, F.explode(F.sequence("first_line", "last_line")).alias("n")
    )
    cuts = materialize(
        numbers.groupBy(*_TEXT_KEY).agg(
            F.sort_array(F.collect_set("n")).alias("deleted")
        ),
        "deleted_lines",
    )
    rows = docs.select(
        F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("version")
    )

    def without_deleted(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "deleted")
        return F.array_join(F.transform(kept, lambda number: lines[number]), "\n")

    text = F.when(F.isnull("deleted"), F.col("row.text")).otherwise(
        let(F.split("row.text", "\n"), without_deleted)
    )
    row = (
        F.col("row")
        .withField("text", text)
        .withField(column, F.coalesce("deleted", F.array()))
    )
    # The cuts grow with the corpus, so they are never broadcast. Hashing them spares the texts a sort.
    return (
        rows.join(cuts.hint("shuffle_hash"), list(_TEXT_KEY), "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _word_offset_window(first: int, last: int) -> WindowSpec:
    """The lines of a text that start so many words after the current one does."""
    return (
        Window.partitionBy(*_TEXT_KEY).orderBy("words_before").rangeBetween(first, last)
    )


def _winnow(docs: DataFrame, min_words: int) -> DataFrame:
    """The lines that are not blank, each with the line that its window selects and, if that is new, its hash."""
    texts = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("version"), "text"
    )
    lines = texts.select(
        *_TEXT_KEY, F.posexplode(F.split("text", "\n")).alias("line", "content")
    )
    content = F.btrim("content", F.lit(_TRIM_CHARS))
    # A line of ``min_words`` words fills a window alone, so counting further would change nothing.
    words = F.size(F.split(content, r"\s+", min_words)).alias("words")
    lines = lines.filter(content != "").select(
        *_TEXT_KEY, "line", F.xxhash64(content).alias("hash"), words
    )
    lines = lines.repartition(*_TEXT_KEY).distinct()

    in_order = Window.partitionBy(*_TEXT_KEY).orderBy("line")
    window = _word_offset_window(0, min_words - 1)
    lines = lines.withColumn(
        "words_before", F.sum("words").over(in_order) - F.col("words")
    )
    least = F.when(
        F.sum("words").over(window) >= min_words,
        F.min(F.struct("hash", "line")).over(window),
    )
    is_new = ~F.col("least").eqNullSafe(
        F.lag("least").over(Window.partitionBy(*_TEXT_KEY).orderBy("words_before"))
    )
    selected = {
        "selected": F.col("least.line"),
        "fingerprint": F.when(is_new, F.col("least.hash")),
    }
    return lines.withColumn("least", least).withColumns(selected).drop("least")


def _fingerprints(docs: DataFrame, min_words: int) -> DataFrame:
    """The selected lines of the texts that share any, with the lines around them and the windows that chose them."""
    lines = materialize(_winnow(docs, min_words), "lines")
    chosen = lines.select(*_TEXT_KEY, "fingerprint").dropna()
    shared = with_group_aggregates(
        chosen, ["fingerprint"], _TEXT_KEY, {"count": F.count("*")}, "count > 1"
    )
    lines = lines.join(shared, list(_TEXT_KEY), "left_semi")

    def run(frame: WindowSpec) -> Column:
        parts = {
            "selected": F.first("selected").over(frame),
            "start": F.min("line").over(frame),
            "end": F.max("line").over(frame),
            "content": F.xxhash64(F.collect_list("hash").over(frame)),
        }
        is_long_enough = F.sum("words").over(frame) >= min_words
        return F.when(
            is_long_enough,
            F.struct(*(part.alias(name) for name, part in parts.items())),
        )

    # The shortest run up to a line covers the end of a repeat. It begins with a window, whose fingerprint it shares.
    by_end = (
        Window.partitionBy(*_TEXT_KEY)
        .orderBy(F.col("words_before") + F.col("words"))
        .rangeBetween(1 - min_words, 0)
    )
    lines = lines.withColumns(
        {
            "up_to_here": run(by_end),
            "from_here": run(_word_offset_window(0, min_words - 1)),
        }
    )
    back = _word_offset_window(-min_words, 0)
    forth = _word_offset_window(0, 2 * min_words)
    neighbour = F.struct("hash", "line", "words")
    around = {
        "windows": F.array_union(
            F.collect_list("from_here").over(back),
            F.collect_list("up_to_here").over(forth),
        ),
        "behind": F.reverse(F.collect_list(neighbour).over(back)),
        "ahead": F.collect_list(neighbour).over(forth),
    }
    lines = lines.withColumns(around)
    own_windows = F.filter(
        "windows", lambda window: window["selected"] == F.col("line")
    ).alias("windows")
    seeds = lines.select(
        *_TEXT_KEY, "line", "hash", own_windows, "behind", "ahead"
    ).filter("size(windows) > 0")
    return materialize(seeds, "fingerprints")


def _extend_seed_matches(seeds: DataFrame, key: str) -> DataFrame:
    """Join each seed with the first one of its key, and measure how far the lines around the two agree."""
    position = F.struct(*_TEXT_KEY, "line")
    hashes = [F.col(f"{way}.hash").alias(way) for way in ("behind", "ahead")]
    first = F.min(F.struct(position.alias("position"), *hashes))
    paired = with_group_aggregates(
        seeds,
        [key],
        [*_TEXT_KEY, "line"],
        {"first": first, "count": F.count("*")},
        "count > 1",
    )

    def agreeing(way: str) -> Column:
        is_same = F.zip_with(
            f"{way}.hash", f"first.{way}", lambda own, other: own.eqNullSafe(other)
        )
        return F.slice(
            way,
            1,
            F.array_position(F.array_append(is_same, False), False).cast("int") - 1,
        )

    def words(lines: Column) -> Column:
        return F.aggregate(lines["words"], F.lit(0), lambda total, count: total + count)

    behind = agreeing("behind")
    ahead = agreeing("ahead")
    match = {
        "is_later": position > F.col("first.position"),
        "first_line": F.element_at(behind, -1)["line"],
        "last_line": F.element_at(ahead, -1)["line"],
        "n_words": words(behind) + words(ahead) - F.col("ahead")[0]["words"],
    }
    return paired.withColumns(match).drop("first", "count")
