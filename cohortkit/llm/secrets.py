"""Secret detection and redaction using only native Spark expressions.

Three regex patterns match secrets with a known format. In addition, every long token is treated as a generated key
unless the tests in `randomness` reject that hypothesis. With millions of tokens, some real keys fail a test by
chance, so the cutoffs are calibrated over the whole corpus with the Benjamini-Hochberg procedure. This bounds the
expected fraction of real keys among the tokens classified as non-random.

Calibration shuffles only a small histogram, and scanning requires no shuffle.
"""

import itertools
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.names import column
from cohortkit.llm.expressions import let, find_matches_with_offsets, replace_spans
from cohortkit.llm.randomness import assess_randomness

# This order breaks ties between spans with the same start offset.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 8
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
_LONG_HEX_PATTERN = "[0-9a-f]{32,}"

# P-values are quantised by rounding up, which keeps them valid: grade g represents 2^(-g/4).
_GRADES_PER_HALVING, _LAST_GRADE = 4, 200


@dataclass(frozen=True)
class SecretScanner:
    """Secret detector. `cutoffs` maps each encoding and length class to the lowest non-random p-value grade."""

    cutoffs: Mapping[str, int]
    min_length: int
    fdr: float

    @classmethod
    def calibrate(
        cls,
        docs: DataFrame,
        fdr: float = 0.05,
        min_length: int = 20,
        text_col: str = "text",
    ) -> "SecretScanner":
        """Calibrate the cutoffs on all tokens of at least `min_length` characters in the corpus.

        Each encoding and length class is calibrated separately. The shortest class uses `fdr`, and the rate halves
        each time the length doubles: longer tokens give the tests more power and are more likely to be keys.
        """
        if not 0 < fdr < 1 or min_length < 2:
            raise ValueError(
                "fdr must lie between 0 and 1, and min_length must be at least 2"
            )
        tokens = docs.select(
            F.explode(
                F.regexp_extract_all(
                    column(text_col), F.lit(_build_token_pattern(min_length)), 0
                )
            ).alias("t")
        )
        histogram = tokens.select(
            F.inline(F.array(_grade_token(F.col("t"), min_length, fdr)))
        )
        histogram = histogram.groupBy("stratum", "rate", "grade").count()
        window = Window.partitionBy("stratum")
        cumulative_fraction = F.sum("count").over(
            window.orderBy(F.desc("grade"))
        ) / F.sum("count").over(window)
        tested = histogram.withColumn(
            "passes",
            _grade_to_p_value(F.col("grade")) <= F.col("rate") * cumulative_fraction,
        )
        cutoff = F.coalesce(
            F.min(F.when(F.col("passes"), F.col("grade"))), F.lit(_LAST_GRADE + 1)
        )
        # Safe to collect: there are seven encodings and at most 31 length classes.
        return cls(
            dict(tested.groupBy("stratum").agg(cutoff).collect()), min_length, fdr
        )

    def spans(self, text: Column, with_names: bool = False) -> Column:
        """Return all secret spans as `start`, `end` (code points, end exclusive) and `kind`, sorted by start.

        `assign` is a value of at least 8 characters assigned to a name such as "password", `access` a cloud access
        key id, `hex` at least 32 hex digits, and `random` a token for which the tests do not reject randomness.
        Spans of different kinds may overlap. Null or empty text has no spans. With `with_names`, an `assign` span
        covers the whole assignment, from the name to the end of the value.
        """

        def find_spans(full_text: Column) -> Column:
            assignments = F.filter(
                find_matches_with_offsets(full_text, _ASSIGNMENT_PATTERN),
                lambda m: F.length(_extract_assigned_value(m)) >= _MIN_ASSIGNED_LENGTH,
            )
            matches_by_kind = (
                (
                    assignments
                    if with_names
                    else F.transform(
                        assignments,
                        lambda m: m.withField("value", _extract_assigned_value(m)),
                    )
                ),
                find_matches_with_offsets(full_text, _ACCESS_KEY_PATTERN),
                find_matches_with_offsets(full_text, _LONG_HEX_PATTERN),
                F.filter(
                    find_matches_with_offsets(
                        full_text, _build_token_pattern(self.min_length)
                    ),
                    lambda m: self.looks_random(m["value"]),
                ),
            )
            return F.sort_array(
                F.concat(
                    *(
                        _to_ranked_spans(matches, rank)
                        for rank, matches in enumerate(matches_by_kind)
                    )
                )
            )

        def label_span(span: Column) -> Column:
            kind = F.lit(list(KINDS))[span["rank"]]
            return F.struct(
                span["start"].alias("start"),
                span["end"].alias("end"),
                kind.alias("kind"),
            )

        return F.transform(let(F.coalesce(text, F.lit("")), find_spans), label_span)

    def looks_random(self, token: Column) -> Column:
        """Return whether the tests fail to reject randomness. Strata unseen in calibration use an uncorrected test."""
        cutoffs = F.create_map(
            *map(F.lit, itertools.chain(*self.cutoffs.items()))
        ).cast("map<string, int>")

        def is_random(graded: Column) -> Column:
            cutoff = F.try_element_at(cutoffs, graded["stratum"])
            return F.coalesce(
                graded["grade"] < cutoff,
                _grade_to_p_value(graded["grade"]) > graded["rate"],
            )

        return let(_grade_token(token, self.min_length, self.fdr), is_random)

    def redacted(self, text: Column, marker: str = "<redacted>") -> Column:
        """Replace each secret with `marker`. Overlapping spans are merged, and null text stays null."""
        return replace_spans(text, self.spans(text), marker)


def scan_secrets(
    docs: DataFrame,
    fdr: float = 0.05,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_names: bool = False,
) -> DataFrame:
    """Calibrate a scanner on `docs` and return one row per document with its id and secret `spans`.

    Null and empty texts have no spans, and long texts are scanned in full. Null ids and duplicate rows are
    preserved. Other columns are ignored, and empty input returns no rows.
    """
    scanner = SecretScanner.calibrate(docs, fdr, text_col=text_col)
    return docs.select(
        column(id_col), scanner.spans(column(text_col), with_names).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, fdr: float = 0.05, text_col: str = "text"
) -> DataFrame:
    """Redact the secrets that `scan_secrets` detects in `text_col`, preserving all rows and columns."""
    scanner = SecretScanner.calibrate(docs, fdr, text_col=text_col)
    return docs.withColumn(text_col, scanner.redacted(column(text_col)))


def _extract_assigned_value(match: Column) -> Column:
    return F.regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2)


def _build_token_pattern(min_length: int) -> str:
    return f"[A-Za-z0-9+/_-]{{{min_length},}}"


def _grade_to_p_value(grade: Column) -> Column:
    return F.pow(2.0, -grade / _GRADES_PER_HALVING)


def _grade_token(token: Column, min_length: int, fdr: float) -> Column:
    """Return a token's `stratum`, the stratum's false discovery `rate`, and the token's p-value `grade`."""
    length_class = F.length(F.bin(F.floor(F.octet_length(token) / min_length))) - 1

    def build_grade_struct(test_result: Column) -> Column:
        p_value = F.greatest(test_result["p"], _grade_to_p_value(F.lit(_LAST_GRADE)))
        return F.struct(
            F.concat_ws(" ", test_result["encoding"], length_class).alias("stratum"),
            (fdr / F.pow(2.0, length_class)).alias("rate"),
            F.floor(-_GRADES_PER_HALVING * F.log2(p_value)).cast("int").alias("grade"),
        )

    return let(assess_randomness(token), build_grade_struct)


def _to_ranked_spans(matches: Column, rank: int) -> Column:
    def to_span(match: Column) -> Column:
        start = match["end"] - F.length(match["value"])
        return F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), match["end"].alias("end")
        )

    return F.transform(matches, to_span)
