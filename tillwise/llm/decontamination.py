"""Detect benchmark contamination, including variants with different numbers, names and units, using only DataFrame ops.

Documents and benchmark items are normalised to templates: lower-case tokens without punctuation, in which each number,
name, unit and gendered pronoun is replaced by a typed placeholder (a slot). Sliding windows over the templates are
joined on their hashes. Windows aligned with the same item form a match, which counts only if its substitutions are
consistent: a replaced name or unit must have the same replacement throughout.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.documents import document_key, let, text_version, sanitise_text
from tillwise.plans.joins import bloom_prune, lookup, lookup_counts
from tillwise.plans.stages import materialize, scratch

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
_SLOT_PLACEHOLDERS = [NUMBER, NAME, UNIT]

# Pronouns change along with names. Unlike the other placeholders, this one still counts as a template word.
PRONOUN = "<pronoun>"
PRONOUNS = "he she him her his hers himself herself".split()

_ONES = "one two three four five six seven eight nine".split()
_TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
_SCALES = "hundred thousand million billion dozen".split()
NUMBER_WORDS = ["zero", *_ONES, *_TEENS, *_TENS, *_SCALES]

# Units of length, mass, volume, time, speed, temperature, power and currency; unit names also match with a plural s.
_UNIT_NAMES = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare
    milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year degree watt volt joule cent dollar euro peso rupee""".split()
_UNIT_SYMBOLS = """mm cm m km inch inches foot feet ft yd mi mg g kg oz lb lbs ml l sec min hr hrs mph kph ° celsius
    fahrenheit kelvin kw kwh % percent $ € £ ¥ usd eur gbp yen yuan""".split()
UNITS = [*_UNIT_NAMES, *(f"{name}s" for name in _UNIT_NAMES), *_UNIT_SYMBOLS]

# Capitalised words that commonly start sentences and questions and must not be treated as names.
_SENTENCE_STARTERS = """After All An And Are As At Before But By Calculate Can Did Do Does Each Every Find For From Given He Her
    His How If In Is It Its Let Of On She Since So Suppose That The Their Then There These They This To We What When
    Where Which While Who Why With You""".split()

_NAME_WORD = rf"(?!(?:{'|'.join(_SENTENCE_STARTERS)})(?!\p{{L}}))\p{{Lu}}\p{{Ll}}++(?![\p{{L}}\p{{M}}])"
_NAME = rf"(?=\p{{Lu}}){_NAME_WORD}(?: {_NAME_WORD}){{0,2}}"

# "Twenty-one", "3 million" and "two hundred and five" are one number token each, while "one two three" is three.
_GAP = r"[\s ‐‑-]++"
_END = r"(?![\p{L}\p{M}])"
_SMALL_NUMBER = rf"(?>(?:(?:{'|'.join(_TENS)}){_GAP}(?:{'|'.join(_ONES)})|zero|{'|'.join(_ONES + _TEENS + _TENS)}){_END})"
_SCALED_NUMBER = rf"(?:{'|'.join(_SCALES)}){_END}(?:{_GAP}{_SMALL_NUMBER}|{_GAP}and{_GAP}{_SMALL_NUMBER}(?!{_GAP}hundred))?+"
# A lookahead on the first letters lets almost every word skip the number-word alternation.
_NUMBER_START = "".join(
    f"[{''.join(sorted(set(letters)))}]" for letters in zip(*NUMBER_WORDS)
)
_NUMBER = rf"(?i:(?:[0-9]++(?:[.,][0-9]++)*+|(?={_NUMBER_START})(?:{_SMALL_NUMBER}|{_SCALED_NUMBER}))(?:{_GAP}{_SCALED_NUMBER})*+)"

_TOKEN = rf"{_NUMBER}|{_NAME}|[\p{{L}}\p{{M}}]++|[%$€£¥°]"

# Minimum distinct words required in a window (excluding numbers) and in a template match (excluding placeholders).
_MIN_INFORMATIVE_WORDS = 4

# Maximum benchmark occurrences of a rare window. More frequent ones, such as a shared instruction prefix, are common.
_RARE_PLACES = 8

_TEXT_KEY_COLUMNS = ["key", "version"]

Materializer = Callable[[DataFrame], DataFrame]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, min_tokens: int = 13
) -> DataFrame:
    """Flag whether each document is `contaminated` by an item (`item_id`, `text`) from `benchmark`.

    A document is contaminated if it contains `window` consecutive tokens of an item verbatim, or if it matches an
    item's template for `min_tokens` tokens (the whole item, if shorter) with names and units substituted one-to-one.
    Numbers and gendered pronouns may vary freely, since repeated values are often coincidental. A multi-word number
    or name counts as one token. An item shorter than `window` forms a single window. Windows with fewer than four
    distinct words are ignored, so null and empty items never match.

    `leak` is null or describes the longest match: its `item_id`, its length in `tokens` and whether it is `verbatim`.
    Ties prefer verbatim matches, then the smallest id. Items sharing a window or template report the smallest id.

    Null and empty texts are clean. Rows with a null or duplicate id are evaluated on their own text. Other columns
    are preserved unless an output column has the same name. Empty input returns no rows, and an empty benchmark
    flags nothing.
    """
    rows = docs.select(F.struct("*").alias("row"), document_key(), text_version())
    rows = rows.join(
        _find_leaks(docs, benchmark, window, min_tokens), _TEXT_KEY_COLUMNS, "left"
    )
    flagged_row = (
        F.col("row")
        .withField("contaminated", F.col("leak").isNotNull())
        .withField("leak", F.col("leak"))
    )
    return rows.select(flagged_row.alias("row")).select("row.*")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, min_tokens: int = 13
) -> DataFrame:
    """Drop the documents that `find_contamination` would flag, preserving the input columns."""
    rows = docs.select(F.struct("*").alias("row"), document_key(), text_version())
    return rows.join(
        _find_leaks(docs, benchmark, window, min_tokens), _TEXT_KEY_COLUMNS, "left_anti"
    ).select("row.*")


def canonicalise(text: Column) -> Column:
    """Tokenise text into a struct of two equal-length arrays: lower-case tokens (`values`) and their `template`."""

    def to_template_token(token: Column, value: Column) -> Column:
        is_number = ((value >= "0") & (value < ":")) | F.substring_index(
            value, " ", 1
        ).isin(NUMBER_WORDS)
        is_name = (token != value) & token.rlike(f"^{_NAME_WORD}")
        placeholder = (
            F.when(is_number, NUMBER)
            .when(value.isin(UNITS), UNIT)
            .when(value.isin(PRONOUNS), PRONOUN)
        )
        return placeholder.when(is_name, NAME).otherwise(value)

    def build_canonical_form(tokens: Column) -> Column:
        return let(
            F.transform(
                tokens, lambda token: F.regexp_replace(F.lower(token), _GAP, " ")
            ),
            lambda values: F.struct(
                values.alias("values"),
                F.zip_with(tokens, values, to_template_token).alias("template"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(_TOKEN), 0), build_canonical_form)


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int, min_tokens: int
) -> DataFrame:
    """Return the best benchmark match (`leak`) for each contaminated text."""
    if window < _MIN_INFORMATIVE_WORDS:
        raise ValueError(f"window must be at least {_MIN_INFORMATIVE_WORDS}")
    texts = docs.select(document_key(), text_version(), sanitise_text().alias("text"))
    with scratch(docs.sparkSession) as keep:
        benchmark_windows = keep(_build_benchmark_windows(benchmark, window))
        widths = sorted(
            row.width for row in benchmark_windows.select("width").distinct().collect()
        ) or [window]

        # Prefilter on window hashes so that full matching runs only on the few texts that share one with the benchmark.
        hashes = texts.select(
            "key",
            F.explode(
                let(
                    canonicalise(F.col("text")),
                    lambda form: _window_hashes(form, widths),
                )
            ),
        )
        hashes = keep(
            bloom_prune(hashes.toDF("key", "hash"), benchmark_windows, "hash")
        )
        candidate_keys = keep(
            lookup(hashes, benchmark_windows.select("hash").distinct(), "hash")
            .select("key")
            .distinct()
        )
        forms = bloom_prune(texts, candidate_keys, "key").select(
            *_TEXT_KEY_COLUMNS, canonicalise(F.col("text")).alias("form")
        )
        windows = F.flatten(
            F.transform(
                F.lit(widths), lambda width: _build_windows(F.col("form"), width)
            )
        )
        hits = keep(
            bloom_prune(
                forms.select(*_TEXT_KEY_COLUMNS, F.inline(windows)),
                benchmark_windows,
                "hash",
            )
        )

        matches = _find_verbatim_matches(hits, benchmark_windows).unionByName(
            _find_template_matches(hits, benchmark_windows, min_tokens, keep)
        )
        best_match = F.min(
            F.struct(
                (-F.col("tokens")).alias("lack"),
                (~F.col("verbatim")).alias("varied"),
                "item_id",
            )
        )
        leak_expr = "named_struct('item_id', best.item_id, 'tokens', -best.lack, 'verbatim', NOT best.varied) AS leak"
        return materialize(
            matches.groupBy(_TEXT_KEY_COLUMNS)
            .agg(best_match.alias("best"))
            .selectExpr(*_TEXT_KEY_COLUMNS, leak_expr)
        )


def _window_starts(tokens: Column, width: Column | int) -> Column:
    window_count = F.size(tokens) - width + 1
    return F.when(window_count > 0, F.sequence(F.lit(1), window_count)).otherwise(
        F.array()
    )


def _window_hashes(form: Column, widths: Sequence[int]) -> Column:
    """Hash every sliding window of the template, for each of the given widths."""

    def hash_windows(template: Column, width: int) -> Column:
        return F.transform(
            _window_starts(template, width),
            lambda start: F.xxhash64(F.slice(template, start, width)),
        )

    return F.concat(*(hash_windows(form["template"], width) for width in widths))


def _build_windows(form: Column, width: Column) -> Column:
    """Build an array of sliding windows, each with its `start`, template `hash` and token `values`."""

    def build_window(start: Column) -> Column:
        template, values = (
            F.slice(form[name], start, width) for name in ("template", "values")
        )
        return F.struct(
            start.alias("start"),
            F.xxhash64(template).alias("hash"),
            values.alias("values"),
        )

    return F.transform(_window_starts(form["values"], width), build_window)


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the informative windows of each benchmark item, with their `template` and `slots`.

    `slots` identifies each name and unit by its first position in the item, and is 0 for other tokens. Items with
    the same template and slots share a `family`. Each item is also indexed in lower case, where no names are
    detected, so that all-lower-case and all-upper-case copies still match.
    """
    case_variants = benchmark.select(
        "item_id",
        F.explode(F.array_distinct(F.array(sanitise_text(), F.lower(sanitise_text())))),
    )
    items = case_variants.select(
        "item_id", F.explode(F.array(canonicalise(F.col("col")))).alias("form")
    )

    def assign_slot_ids(values: Column) -> Column:
        def get_slot_id(kind: Column, value: Column) -> Column:
            return F.when(
                kind.isin(NAME, UNIT), F.array_position(values, value)
            ).otherwise(0)

        return F.zip_with("form.template", values, get_slot_id)

    items = items.withColumn(
        "slots",
        F.explode(
            F.array(
                let(F.zip_with("form.template", "form.values", _stem), assign_slot_ids)
            )
        ),
    )
    items = items.withColumns(
        {"family": F.xxhash64("form.template", "slots"), "length": F.size("slots")}
    )
    items = items.withColumn("width", F.least("length", F.lit(window)))
    windows = items.select(
        "*", F.inline(_build_windows(F.col("form"), F.col("width")))
    ).withColumns(
        {
            "template": F.slice("form.template", "start", "width"),
            "slots": F.slice("slots", "start", "width"),
        }
    )
    words = F.zip_with(
        "template", "values", lambda kind, value: F.when(kind != NUMBER, value)
    )
    return windows.drop("form").filter(
        F.size(F.array_distinct(F.array_compact(words))) >= _MIN_INFORMATIVE_WORDS
    )


def _stem(kind: Column, value: Column) -> Column:
    """Stem units so that singular and plural forms compare equal. Other values are unchanged."""
    return F.when(kind == UNIT, F.regexp_replace(value, "e?s?$", "")).otherwise(value)


def _find_verbatim_matches(hits: DataFrame, known: DataFrame) -> DataFrame:
    item_by_window = known.groupBy("values").agg(F.min("item_id").alias("item_id"))
    positions = F.explode(F.sequence("start", F.col("start") + F.size("values") - 1))
    matched_positions = lookup(hits, item_by_window, "values").select(
        *_TEXT_KEY_COLUMNS, "item_id", positions.alias("place")
    )
    return matched_positions.groupBy(*_TEXT_KEY_COLUMNS, "item_id").agg(
        F.countDistinct("place").alias("tokens"), F.lit(True).alias("verbatim")
    )


def _find_template_matches(
    hits: DataFrame, known: DataFrame, min_tokens: int, keep: Materializer
) -> DataFrame:
    """Find groups of windows at the same offset (`shift`) to an item that are long enough and map slots one-to-one."""
    informative_windows = known.filter(
        F.size(F.array_except("template", F.lit(_SLOT_PLACEHOLDERS))) > 1
    )
    required_tokens = F.least("length", F.lit(min_tokens)).alias("needed")
    family_windows = informative_windows.groupBy(
        "hash",
        "family",
        required_tokens,
        F.col("start").alias("item_start"),
        "template",
        "slots",
    )
    aligned = _aligned(
        hits, keep(family_windows.agg(F.min("item_id").alias("item_id"))), keep
    )
    match_keys = [*_TEXT_KEY_COLUMNS, "family", "needed", "shift"]
    tokens = aligned.selectExpr(
        *match_keys,
        "item_id",
        "item_start",
        "posexplode(arrays_zip(slots, template, values)) AS (step, token)",
    )
    substitution = F.struct(
        F.col("token.slots").alias("slot"),
        _stem(F.col("token.template"), F.col("token.values")).alias("by"),
    )
    candidates = tokens.groupBy(match_keys).agg(
        F.min("item_id").alias("item_id"),
        F.size(F.collect_set(F.col("item_start") + F.col("step")))
        .cast("long")
        .alias("tokens"),
        F.collect_set(F.when(F.col("token.slots") > 0, substitution)).alias("fillings"),
        F.size(
            F.array_except(F.collect_set("token.template"), F.lit(_SLOT_PLACEHOLDERS))
        ).alias("words"),
    )
    slot_count, value_count = (
        F.size(F.array_distinct(F.col("fillings")[field])) for field in ("slot", "by")
    )
    is_consistent = (slot_count == F.size("fillings")) & (
        value_count == F.size("fillings")
    )
    is_long_enough = (F.col("tokens") >= F.col("needed")) & (
        F.col("words") >= _MIN_INFORMATIVE_WORDS
    )
    return candidates.filter(is_consistent & is_long_enough).select(
        *_TEXT_KEY_COLUMNS, "item_id", "tokens", F.lit(False).alias("verbatim")
    )


def _aligned(hits: DataFrame, windows: DataFrame, keep: Materializer) -> DataFrame:
    """Join `hits` to the families' `windows` and add their offset (`shift`), limiting fan-out on common windows.

    A common window is joined only to families already anchored at that offset by a rare window. Other families can
    match only on their common windows, so those with the same `outline` hash share a single representative.
    """
    shift = (F.col("start") - F.col("item_start")).alias("shift")
    is_rare = F.col("count") <= _RARE_PLACES
    windows_with_counts = keep(
        lookup_counts(windows, windows.groupBy("hash").count(), "hash")
    )
    common_windows = keep(
        _add_outline_hashes(windows_with_counts.filter(~is_rare).drop("count"))
    )
    rare_hits = lookup(
        hits, windows_with_counts.filter(is_rare).drop("count"), "hash"
    ).select("*", shift)

    anchored_windows = lookup(
        rare_hits.select(*_TEXT_KEY_COLUMNS, "family", "shift").distinct(),
        common_windows,
        "family",
    )
    anchored_windows = keep(
        anchored_windows.withColumn("start", F.col("item_start") + F.col("shift"))
    )
    anchored_hits = anchored_windows.join(hits, [*_TEXT_KEY_COLUMNS, "start", "hash"])

    position_keys = [*_TEXT_KEY_COLUMNS, "start", "outline", "place"]
    fully_anchored = (
        anchored_windows.groupBy(*position_keys, "members")
        .count()
        .filter("count = members")
    )
    representatives = common_windows.filter("family = leader").withColumn(
        "family", F.col("outline")
    )
    unanchored_hits = (
        lookup(hits, representatives, "hash")
        .join(fully_anchored, position_keys, "left_anti")
        .select("*", shift)
    )
    return rare_hits.union(anchored_hits.select(rare_hits.columns)).union(
        unanchored_hits.select(rare_hits.columns)
    )


def _add_outline_hashes(windows: DataFrame) -> DataFrame:
    """Add `outline`, a hash of each family's `windows` that is independent of their starting offset in the item.

    `place` is a window's offset within the outline, `members` is the number of families sharing the outline, and
    `leader` is their representative: the family with the smallest item id.
    """
    families = windows.groupBy("family", "needed").agg(
        F.min("item_id").alias("item_id"),
        F.min("item_start").alias("begin"),
        F.sort_array(F.collect_list(F.struct("item_start", "hash", "slots"))).alias(
            "windows"
        ),
    )
    offsets = F.transform("windows.item_start", lambda start: start - F.col("begin"))
    slots = let(
        F.flatten("windows.slots"),
        lambda slot_ids: F.transform(
            slot_ids, lambda slot: F.array_position(slot_ids, slot)
        ),
    )
    families = families.withColumn(
        "outline", F.xxhash64("needed", "windows.hash", offsets, slots)
    )
    outlines = families.groupBy("outline").agg(
        F.count("*").alias("members"),
        F.expr("min_by(family, struct(item_id, family)) AS leader"),
    )
    family_outlines = lookup(
        families.select("family", "begin", "outline"), outlines, "outline"
    )
    return (
        windows.join(family_outlines, "family")
        .withColumn("place", F.col("item_start") - F.col("begin"))
        .drop("begin")
    )
