"""Detect benchmark items in documents, including copies with different numbers, names or units.

Both sides are normalised to templates in which those words are typed placeholders (slots). They
are joined on the hashes of all sliding template windows, and the windows that align a document
with an item are checked for slot consistency: a true copy always maps each of the item's values to
the same replacement. Only built-in Spark functions are used. A benchmark with a small row count is
broadcast, so that only matches are shuffled; a larger one uses a shuffle join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    flatten,
    initcap,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from procure_spark.llm.frames import document_key, to_keyed_rows, lookup_side
from procure_spark.llm.stop_words import STOP_WORDS

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English numerals.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Measurement and currency units, split by whether they take a regular -s plural.
_REGULAR_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ounce pound lb ton tonne milliliter millilitre liter litre cup pint
    quart gallon second minute hour day week month year cent dollar euro rupee degree
""".split()
_OTHER_UNITS = """
    mm cm m km inch inches foot feet ft mg g kg oz ml sec min hr mph kph yen usd eur gbp percent
    $ € £ ¥ % °
""".split()
UNIT_WORDS = [*_REGULAR_UNITS, *(f"{unit}s" for unit in _REGULAR_UNITS), *_OTHER_UNITS]

_NUMBER_PATTERN = r"[0-9]++(?:[.,/:][0-9]++)*+"
_TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}]++|{_NUMBER_PATTERN}|[$€£¥%°]"
_LEADING_CURRENCY_PATTERN = rf"([$€£¥]) ?({_NUMBER_PATTERN})"
_CAPITALISED_PATTERN = r"^\p{Lu}\p{Ll}"


@dataclass(frozen=True)
class MatchSettings:
    """Matching thresholds.

    Lengths are in tokens (words, numbers and unit symbols), ignoring case and punctuation.
    """

    window: int = 8
    """Sliding window size. A shorter item forms a single window."""
    shortest_item: int = 5
    """Minimum item length. Shorter items are not evidence of contamination and are ignored."""
    min_tokens: int = 13
    """Minimum number of item tokens a document must match, unless it matches the whole item."""
    min_consistency: float = 0.8
    """Minimum ratio of distinct values on the side with fewer to distinct pairs; 1 is one-to-one."""


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``matches`` for every row.

    ``matches`` lists the rows from ``find_benchmark_matches``. Null or empty text is clean, as is
    all text if the benchmark is empty. Null ids and duplicate rows are reported like any other.
    Text is never truncated, other columns are ignored, and empty input returns no rows.
    """
    match = struct("item_id", "tokens", "coverage", "reparameterised")
    matches = find_benchmark_matches(docs, benchmark, settings)
    doc_matches = matches.groupBy("key").agg(
        sort_array(collect_list(match)).alias("matches")
    )
    joined = docs.select(document_key().alias("key")).join(doc_matches, "key", "left")
    matches_or_empty = coalesce("matches", array())
    return joined.select(
        "key.doc_id",
        col("matches").isNotNull().alias("contaminated"),
        size(matches_or_empty).cast("bigint").alias("n_items"),
        matches_or_empty.alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, preserving all columns."""
    contaminated_keys = (
        find_benchmark_matches(docs, benchmark, settings).select("key").distinct()
    )
    return (
        to_keyed_rows(docs)
        .join(lookup_side(contaminated_keys), "key", "anti")
        .select("row.*")
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return one row per document ``key`` and matching ``item_id`` in ``benchmark`` (item_id, text).

    ``tokens`` is the number of item tokens matched, ``coverage`` is the fraction matched, and
    ``reparameterised`` is true if any slot value differs. Items are deduplicated by text, keeping
    the smallest id.
    """
    index = lookup_side(_item_windows(benchmark, settings))
    widths = index.agg(collect_set("width")).first()[0] or [settings.window]

    templates = _build_templates(docs, document_key().alias("key"))
    windows = _hash_windows(templates.withColumn("width", explode(lit(widths))))
    hashes = when(col("dense"), array("template", "verbatim")).otherwise(
        array("template")
    )
    probes = windows.select("key", explode(hashes).alias("window"), "start", "slots")
    hits = probes.join(index, "window")
    matched_tokens = _filter_consistent_windows(
        hits, settings.min_consistency
    ).withColumn("token", explode(_window_positions(col("item_start"))))
    matches = matched_tokens.groupBy("key", "item", "length").agg(
        size(collect_set("token")).alias("tokens"),
        F.max("changed").alias("reparameterised"),
    )
    has_enough_tokens = col("tokens") >= least("length", lit(settings.min_tokens))
    return matches.filter(has_enough_tokens).selectExpr(
        "key",
        "item.item_id",
        "tokens",
        "tokens / length AS coverage",
        "reparameterised",
    )


def _item_windows(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return each item's ``window`` hashes, with the positions of their fixed ``words``.

    Names are detected by capitalisation, so items are also indexed in lower and title case. Dense
    windows must match verbatim if the item is nearly all slots, such as a numeric table, or if
    title-casing has turned its ordinary words into names.
    """
    distinct_items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    case_variants = distinct_items.select(
        struct("item_id", xxhash64("text").alias("digest")).alias("item"),
        col("text").alias("given"),
        explode(array("text", lower("text"), initcap("text"))).alias("text"),
    )
    is_title_cased = ~col("text").isin(col("given"), lower("given"))
    has_enough_words = _has_enough_fixed_words(
        size(F.filter("values", lambda value: value == 0)), col("length")
    )
    items = (
        _build_templates(case_variants, col("item"), is_title_cased.alias("titled"))
        .withColumn("length", size("shape"))
        .withColumn("width", least("length", lit(settings.window)))
        .withColumn("literal", col("titled") | ~has_enough_words)
        .filter(col("length") >= settings.shortest_item)
    )
    requires_verbatim = col("dense") & col("literal")
    word_positions = F.filter(
        _window_positions(col("start")), lambda pos: element_at("values", pos) == 0
    )
    windows = _hash_windows(items).select(
        "item",
        "length",
        "width",
        when(requires_verbatim, col("verbatim"))
        .otherwise(col("template"))
        .alias("window"),
        col("start").alias("item_start"),
        col("slots").alias("item_slots"),
        word_positions.alias("words"),
    )
    return windows.distinct()


def _window_positions(start: Column) -> Column:
    return sequence(start, start + col("width") - 1)


def _has_enough_fixed_words(words: Column, tokens: Column) -> Column:
    """Check that fixed words make up at least a quarter of the template or half a window."""
    return (4 * words >= tokens) | (2 * words >= col("width"))


def _placeholder(token: Column, folded: Column) -> Column:
    """Return the token's placeholder type, or null if it is not a slot.

    Any capitalised word other than a stop word is treated as a name. This needs no context, so a
    passage has the same template wherever it appears.
    """
    is_name = (
        (token != folded)
        & token.rlike(_CAPITALISED_PATTERN)
        & ~folded.isin(sorted(STOP_WORDS))
    )
    return (
        when(folded.isin(UNIT_WORDS), UNIT)
        .when(folded.between("0", ":") | folded.isin(NUMBER_WORDS), NUMBER)
        .when(is_name, NAME)
    )


def _build_templates(df: DataFrame, *id_cols: Column) -> DataFrame:
    """Tokenise ``text`` and hash each token's template form (``shape``) and slot value.

    ``values`` holds 0 for tokens that are not slots.
    """
    text = regexp_replace(coalesce("text", lit("")), _LEADING_CURRENCY_PATTERN, "$2 $1")
    folded = transform(
        "tokens", lambda token: replace(lower(token), lit("ß"), lit("ss"))
    )
    tokenised = (
        df.select(
            *id_cols, regexp_extract_all(text, lit(_TOKEN_PATTERN), 0).alias("tokens")
        )
        .withColumn("folded", folded)
        .withColumn("types", zip_with("tokens", "folded", _placeholder))
    )
    shape = zip_with(
        "types", "folded", lambda slot, word: xxhash64(coalesce(slot, word))
    )
    values = zip_with(
        "types",
        "folded",
        lambda slot, word: when(slot.isNull(), 0).otherwise(xxhash64(word)),
    )
    return tokenised.withColumns({"shape": shape, "values": values}).drop(
        "tokens", "folded", "types"
    )


def _hash_windows(templates: DataFrame) -> DataFrame:
    """Explode templates into sliding windows of ``width`` tokens, with ``start`` and ``slots``.

    Each window is hashed without its slot values (``template``) and with them (``verbatim``), and
    is flagged ``dense`` if more than half of its tokens are slots.
    """
    last_start = size("shape") - col("width") + 1
    starts = when(last_start >= 1, sequence(lit(1), last_start))
    slots = array_remove(F.slice("values", "start", "width"), lit(0).cast("bigint"))
    return (
        templates.withColumn("start", explode(starts))
        .withColumn("slots", slots)
        .withColumn("dense", 2 * size("slots") > col("width"))
        .withColumn("template", xxhash64(F.slice("shape", "start", "width")))
        .withColumn("verbatim", xxhash64("template", "slots"))
    )


def _filter_consistent_windows(hits: DataFrame, min_consistency: float) -> DataFrame:
    """Keep hits that are verbatim or belong to an alignment with consistent slot values.

    An alignment groups the hits of one item at one offset in a document, so it has at most as many
    rows as the item has tokens. It must also have enough fixed words, because any sequence of
    numbers aligns with any other.
    """
    is_changed = col("slots") != col("item_slots")
    offset = col("start") - col("item_start")
    pairs = array_distinct(flatten(collect_set(arrays_zip("item_slots", "slots"))))
    alignments = hits.groupBy(
        "key", "item", "length", "width", offset.alias("offset")
    ).agg(
        collect_set(struct("item_start", is_changed.alias("changed"))).alias("windows"),
        pairs.alias("pairs"),
        size(array_distinct(flatten(collect_set("words")))).alias("words"),
    )
    distinct_counts = [
        size(array_distinct(side)) for side in ("pairs.item_slots", "pairs.slots")
    ]
    is_consistent = least(*distinct_counts) >= min_consistency * size("pairs")
    n_tokens = size(
        array_distinct(flatten(transform("windows.item_start", _window_positions)))
    )
    flagged = alignments.withColumn(
        "copied", is_consistent & _has_enough_fixed_words(col("words"), n_tokens)
    )
    verbatim_windows = F.filter("windows", lambda window: ~window["changed"])
    valid_windows = when(col("copied"), col("windows")).otherwise(verbatim_windows)
    return flagged.select("key", "item", "length", "width", inline(valid_windows))
