"""Detect benchmark contamination in documents, even when numbers, names or units have been changed.

Texts are normalized to templates: "Ann buys 3 kg" and "Bo buys 7.5 pounds" both become "<name> buys <number> <unit>".
Sliding windows of the document templates are hash-joined with those of the benchmark. A match counts if it is
verbatim, or if its slots are substituted consistently: benchmark values map one-to-one to document values.

A slot can span several words, as in "Mary Jane buys twenty-five kg". Such texts get a second tokenization with those
words merged. The word-level tokenization is kept, since adjacent capitalised words may also be a title or two names.

Uses only built-in Spark functions. Document windows are shuffled only if their hash occurs in the benchmark.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.names import column
from cohortkit.llm.expressions import indices
from cohortkit.llm.rows import row_key, make_unique_column_name
from cohortkit.operators.joins import fanout_join
from cohortkit.runtime.workspace import materialize

# Words that are treated as numbers.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
dozen""".split()

# Units of length, mass, volume, time, currency and a few others. Names match in both singular and plural form.
UNIT_NAMES = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile milligram gram
kilogram ton tonne ounce pound milliliter millilitre liter litre pint quart gallon second minute hour day week month
year cent dollar euro rupee peso degree watt volt joule calorie byte acre hectare""".split()
UNIT_SYMBOLS = "mm cm m km ft mi mg g kg lb lbs oz ml sec min hr hrs mph kph usd eur gbp kb mb gb".split()
UNITS = [
    *UNIT_NAMES,
    *(name + "s" for name in UNIT_NAMES),
    *UNIT_SYMBOLS,
    "inch",
    "inches",
    "foot",
    "feet",
    "percent",
]

# Third-person pronouns. These change along with names, so they are all normalized to "they".
PRONOUNS = (
    "he him his himself she her hers herself they them their theirs themselves".split()
)

# A token is a number or a word. Punctuation, symbols and whitespace act only as delimiters.
_TOKEN_PATTERN = r"\p{L}[\p{L}\p{M}]*+|[0-9]++(?:[.,][0-9]++)*+"
_CAPITALISED_PATTERN = r"\p{Lu}\p{M}{0,3}\p{Ll}"

# Match the space or hyphen between two capitalised words or two number words. The cheaper lookahead comes first.
_NAME_PART = _CAPITALISED_PATTERN + r"[\p{L}\p{M}]{0,30}"
_NUMBER_PART = "|".join(NUMBER_WORDS)
_NAME_SEPARATOR_PATTERN = rf"(?={_CAPITALISED_PATTERN})(?<=(?<!\pL){_NAME_PART}.)"
_NUMBER_SEPARATOR_PATTERN = (
    rf"(?=(?:{_NUMBER_PART})(?!\pL))(?<=(?<!\pL)(?i:{_NUMBER_PART}).)"
)
_SLOT_SEPARATOR_PATTERN = (
    f"[ -](?:{_NAME_SEPARATOR_PATTERN}|{_NUMBER_SEPARATOR_PATTERN})"
)
# This is a combining mark, so the tokenizer treats the words on either side as a single token.
_JOINER = "\N{COMBINING GRAPHEME JOINER}"

# A broadcast table with this many window hashes takes about 130 MB.
MAX_BROADCAST_WINDOWS = 2_000_000


@dataclass(frozen=True)
class TemplateMatchConfig:
    """Thresholds for template matching.

    `window` consecutive tokens must match. Shorter items must match in full, and items below `min_tokens` are ignored.

    A window with changed slots needs at least `min_fixed_share` of its tokens to be non-slot words; otherwise any
    two tables of numbers would match. `min_consistency` is the fraction of a passage's distinct substitutions that
    must be one-to-one.
    """

    window: int = 13
    min_tokens: int = 8
    min_fixed_share: float = 0.5
    min_consistency: float = 0.8

    def __post_init__(self):
        if not 1 <= self.min_tokens <= self.window:
            raise ValueError("min_tokens must lie between 1 and the window")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TemplateMatchConfig = TemplateMatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Flag documents that contain items from a benchmark with `item_id` and `text` columns.

    Returns one row per document: its id, whether it is `contaminated`, the sorted matching `item_ids`, the number of
    matching windows (`n_windows`), and how many of those have changed slots (`n_reworded`). Each item is counted
    using the tokenization that matches the most windows.

    Null or empty documents are clean, and null or empty items match nothing. Ids may be null or non-unique on either
    side. Duplicate documents are all returned, and duplicate items count once. Other columns are ignored. Empty
    input returns no rows, and an empty benchmark leaves all documents clean.
    """
    matches = (
        _select_best_tokenizations(
            _find_matching_passages(docs, benchmark, config, id_col, text_col)
        )
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_set("item.id")).alias("item_ids"),
            F.sum("n_windows").alias("n_windows"),
            F.sum("n_reworded").alias("n_reworded"),
        )
    )
    return (
        docs.select(row_key(id_col, text_col).alias("row"))
        .join(matches, "row", "left")
        .select(
            F.col("row.id").alias(id_col),
            F.col("n_windows").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            *(
                F.coalesce(name, F.lit(0)).alias(name)
                for name in ("n_windows", "n_reworded")
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TemplateMatchConfig = TemplateMatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the documents that `flag_contaminated` would flag, preserving all columns."""
    key_col = make_unique_column_name(docs, "row")
    matched_keys = _find_matching_passages(
        docs, benchmark, config, id_col, text_col
    ).select(F.col("row").alias(key_col))
    keyed_docs = docs.withColumn(key_col, row_key(id_col, text_col))
    return keyed_docs.join(
        materialize(matched_keys.distinct()), key_col, "left_anti"
    ).drop(key_col)


def tokenize(text: Column) -> Column:
    """Split text into number and word tokens."""
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def build_template(tokens: Column) -> Column:
    """Lowercase tokens and replace numbers, units and names with placeholders. Any capitalised word may be a name."""

    def normalize_token(token: Column, lowered: Column) -> Column:
        placeholder = (
            F.when(lowered.isin(NUMBER_WORDS), "<number>")
            .when(lowered.isin(PRONOUNS), "they")
            .otherwise("<unit>")
        )
        return (
            F.when(F.ascii(token).between(ord("0"), ord("9")), "<number>")
            .when(lowered.isin(*NUMBER_WORDS, *PRONOUNS, *UNITS), placeholder)
            .when(
                (token != lowered) & token.rlike("^" + _CAPITALISED_PATTERN), "<name>"
            )
            .otherwise(lowered)
        )

    # Classify multi-word tokens by their first word.
    first_words = F.transform(
        tokens, lambda token: F.substring_index(F.lower(token), _JOINER, 1)
    )
    return F.zip_with(tokens, first_words, normalize_token)


def _build_tokenizations(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return word-level `tokens` per `row` as `reading` 0 and, if it has multi-word slots, merged tokens as 1."""
    texts = df.select(
        row_key(id_col, text_col).alias("row"), column(text_col).alias("text")
    )
    variants = F.array_distinct(
        F.array("text", F.regexp_replace("text", _SLOT_SEPARATOR_PATTERN, _JOINER))
    )
    exploded = texts.select("row", F.posexplode(variants).alias("reading", "text"))
    return exploded.select("row", "reading", tokenize(F.col("text")).alias("tokens"))


def _lowercase_tokens(tokens: Column) -> Column:
    return F.transform(tokens, lambda token: F.lower(token))


def _build_benchmark_windows(
    benchmark: DataFrame, config: TemplateMatchConfig
) -> DataFrame:
    """Build each item's windows. Names are undetectable in lowercased passages, so also index items in lowercase."""
    items = _build_tokenizations(benchmark, "item_id", "text")
    case_variants = items.filter(F.size("tokens") >= config.min_tokens).select(
        F.col("row").alias("item"),
        F.col("reading").alias("item_reading"),
        F.explode(F.array("tokens", _lowercase_tokens(F.col("tokens")))).alias(
            "tokens"
        ),
    )
    starts = indices(F.greatest(F.size("tokens") - config.window + 1, F.lit(1)))
    tokens = F.slice("tokens", F.col("item_start") + 1, config.window)
    windows = case_variants.withColumn("item_start", F.explode(starts)).select(
        "item",
        "item_reading",
        "item_start",
        build_template(tokens).alias("template"),
        _lowercase_tokens(tokens).alias("item_values"),
    )
    return windows.distinct().withColumn(
        "hash", F.xxhash64(F.slice("template", 1, config.min_tokens))
    )


def _find_matching_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TemplateMatchConfig,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Find document and item windows with equal templates.

    The join key hashes only the first `min_tokens` tokens, which every window has.
    """
    benchmark_windows = materialize(_build_benchmark_windows(benchmark, config))
    hashes = benchmark_windows.select("hash")
    if hashes.count() <= MAX_BROADCAST_WINDOWS:
        hashes = F.broadcast(hashes)

    tokenized = _build_tokenizations(docs, id_col, text_col).withColumn(
        "canonical", build_template(F.col("tokens"))
    )
    start = F.col("start")
    candidates = (
        tokenized.withColumn(
            "start", F.explode(indices(F.size("tokens") - config.min_tokens + 1))
        )
        .select(
            "row",
            "reading",
            "start",
            F.xxhash64(
                *(F.col("canonical")[start + i] for i in range(config.min_tokens))
            ).alias("hash"),
            F.slice("tokens", start + 1, config.window).alias("tokens"),
        )
        .join(hashes, "hash", "left_semi")
    )
    tokens = F.slice("tokens", 1, F.size("template"))
    materialized = materialize(candidates)
    matches = fanout_join(
        materialized.distinct(),
        benchmark_windows,
        "hash",
        "inner",
        skew_from=materialized,
    )
    return matches.filter(build_template(tokens) == F.col("template")).withColumn(
        "values", _lowercase_tokens(tokens)
    )


def _find_matching_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TemplateMatchConfig,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return one row per qualifying passage: a group of matching windows with the same document-to-item offset."""
    aligned_tokens = F.arrays_zip("template", "item_values", "values")
    slots = F.filter(aligned_tokens, lambda token: token["template"].startswith("<"))
    matches = _find_matching_windows(docs, benchmark, config, id_col, text_col).select(
        "row",
        "item",
        F.struct("reading", "item_reading").alias("readings"),
        (F.col("start") - F.col("item_start")).alias("shift"),
        (F.col("values") == F.col("item_values")).alias("verbatim"),
        slots.alias("slots"),
        (1 - F.size(slots) / F.size("template")).alias("fixed_share"),
    )
    # The collected list is bounded, since a passage has no more windows than its benchmark item.
    passages = (
        matches.filter(
            F.col("verbatim") | (F.col("fixed_share") >= config.min_fixed_share)
        )
        .groupBy("row", "item", "readings", "shift")
        .agg(
            F.count_if("verbatim").alias("n_verbatim"),
            F.count_if(~F.col("verbatim")).alias("n_changed"),
            F.array_distinct(F.flatten(F.collect_list("slots"))).alias("substitutions"),
        )
    )
    n_one_to_one = F.least(
        *(
            F.size(F.array_distinct(f"substitutions.{side}"))
            for side in ("item_values", "values")
        )
    )
    is_consistent = n_one_to_one >= config.min_consistency * F.size("substitutions")
    n_reworded = F.when(is_consistent, F.col("n_changed")).otherwise(0)
    n_windows = (F.col("n_verbatim") + n_reworded).alias("n_windows")
    return passages.select("row", "item", "readings", n_windows, "n_verbatim").filter(
        F.col("n_windows") > 0
    )


def _select_best_tokenizations(passages: DataFrame) -> DataFrame:
    """Return counts per document and item for the tokenizations with the most windows, then most verbatim windows."""
    counts = F.struct(
        *(F.sum(name).alias(name) for name in ("n_windows", "n_verbatim"))
    )
    by_tokenization = passages.groupBy("row", "item", "readings").agg(
        counts.alias("counts")
    )
    best = (
        by_tokenization.groupBy("row", "item")
        .agg(F.max("counts").alias("counts"))
        .select("row", "item", "counts.*")
    )
    return best.withColumn("n_reworded", F.col("n_windows") - F.col("n_verbatim"))
