"""Schema inference for exports: infer each file's column types and date formats, then merge by column name."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.functions.parsing import matches_pattern, parse_as, parse_number
from plantcast.schema import SchemaError
from plantcast.sources.extracts import RECORD_ID, Extracts, field_at
from plantcast.storage.scratch import materialize_lookup_table, materialize

_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
# Supported date formats and their regexes. Unresolved ties go to the format listed first.
DATE_FORMATS = {
    "yyyy-M-d": "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}",
    "yyyy/M/d": "[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}",
    "M/d/yyyy": "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}",
    "d/M/yyyy": "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}",
    "d.M.yyyy": r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}",
    "d-MMM-yyyy": "[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}",
    "MMMM d, yyyy": f"(?i:{_MONTHS})" + " [0-9]{1,2}, [0-9]{4}",
}
_DATE_LIKE_PATTERN = r"\A(?:[0-9]{1,4}[-/.]\w{1,3}[-/.]|[A-Za-z]{3,9}+ [0-9]{1,2},)"
_TIME_OF_DAY_PATTERN = r"[ T]([0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)"

# Groups of compatible types, each ordered from narrowest to widest.
_TYPE_FAMILIES = [["boolean"], ["bigint", "double"], ["date", "timestamp_ntz"]]


@dataclass(frozen=True)
class InferenceRules:
    """Thresholds for schema inference.

    Attributes:
        min_share: Minimum fraction of a merged column's values that must match a type for it to be inferred. Other
            values are preserved in `unparsed`. At 1, a single mismatch leaves the whole column as strings.
        code_share: Digit strings are treated as codes and remain strings if this fraction has a leading zero, or if
            any has one and all have the same length of three or more.
        max_columns: Maximum number of distinct column names. Exceeding it raises, since the files cannot be one table.
    """

    min_share: float = 0.9
    code_share: float = 0.25
    max_columns: int = 1000

    def are_codes(self) -> Column:
        """Return a predicate that detects zero-padded codes from per-file or overall column statistics."""
        leading_zeros = F.col("leading_zeros")
        is_fixed_width = (F.col("min_length") == F.col("max_length")) & (
            F.col("min_length") >= 3
        )
        return (leading_zeros > 0) & (
            is_fixed_width | (leading_zeros >= self.code_share * F.col("value_count"))
        )


@dataclass(frozen=True)
class CombinedColumn:
    """A column in the merged schema. `date_format` is its most common format across files."""

    name: str
    data_type: str
    date_format: str | None


def infer_file_types(
    extracts: Extracts,
    rules: InferenceRules = InferenceRules(),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Infer the majority type and date format per file and column, and count the matching values.

    An empty column has a null type. Dates that match several formats equally, as when no day is after the 12th, are
    flagged as `ambiguous`. They use the column's most common format among unambiguous files, looking first in the
    same folder, then under the same second-level folder, then across all files.
    """
    text = F.col("text")
    date_like = F.col("date_like")
    # Cheap prechecks skip regex matching for most values. Signs, the dot and digits all sort before the colon.
    number_like = F.when(text < ":", text)
    boolean_like = F.when(F.octet_length(text) <= len("false"), text)
    names = (
        F.array_distinct("header")
        if columns is None
        else F.array_intersect("header", F.lit(list(columns)))
    )
    cells_df = (
        extracts.fields(header=F.col("header"), names=names)
        .select(
            "object_name", "header", "fields", F.explode("names").alias("column_name")
        )
        .withColumn(
            "position", F.array_position("header", F.col("column_name")).cast("int")
        )
        .withColumn("text", field_at(F.col("position") - 1))
        .withColumn("date_like", F.when(text.rlike(_DATE_LIKE_PATTERN), text))
    )
    scalar_candidates = {
        "boolean": boolean_like,
        "bigint": number_like,
        "double": number_like,
    }
    parsed_cols = {
        dtype: _parse_scalar(candidate, dtype)
        for dtype, candidate in scalar_candidates.items()
    }
    parsed_cols |= {
        pattern: _parse_timestamp(date_like, pattern) for pattern in DATE_FORMATS
    }
    stats_df = cells_df.groupBy("object_name", "column_name", "position").agg(
        F.count(text).alias("value_count"),
        F.count_if(text.startswith("0") & matches_pattern(text, "0[0-9]+")).alias(
            "leading_zeros"
        ),
        F.min(F.octet_length(text)).alias("min_length"),
        F.max(F.octet_length(text)).alias("max_length"),
        F.count_if(date_like.contains(":")).alias("times"),
        F.array(*map(F.count, parsed_cols.values())).alias("fits"),
    )
    max_matches = F.array_max("fits")
    is_string = rules.are_codes() | (max_matches * 2 <= F.col("value_count"))
    best_candidates = F.when(
        ~is_string,
        F.filter(
            F.lit(list(parsed_cols)), lambda _, i: F.col("fits")[i] == max_matches
        ),
    )
    match_count = F.when(is_string, F.col("value_count")).otherwise(max_matches)
    inferred_df = _resolve_ambiguous_date_formats(
        materialize(
            stats_df.withColumns(
                {"best": best_candidates, "fitting_count": match_count}
            )
        )
    )

    is_date = F.col("date_format").isNotNull()
    data_type = (
        F.when(F.col("value_count") == 0, None)
        .when(is_date, F.when(F.col("times") > 0, "timestamp_ntz").otherwise("date"))
        .otherwise(F.coalesce(F.col("best")[0], F.lit("string")))
    )
    type_cols = (
        data_type.alias("data_type"),
        "date_format",
        (is_date & (F.size("best") > 1)).alias("ambiguous"),
    )
    stat_cols = (
        "value_count",
        "fitting_count",
        "leading_zeros",
        "min_length",
        "max_length",
    )
    return inferred_df.select(
        "object_name", "column_name", "position", *type_cols, *stat_cols
    )


def combine_types(
    file_types_df: DataFrame,
    rules: InferenceRules = InferenceRules(),
    known_types: Mapping[str, str] | None = None,
) -> list[CombinedColumn]:
    """Merge per-file schemas, widening types as needed and ordering columns by their most common position."""
    # A file classified as codes because of a few zero-padded values must not count against a numeric type.
    # Code detection is reapplied to the totals across all files.
    effective_type = F.when(rules.are_codes(), "bigint").otherwise(F.col("data_type"))
    match_count = F.when(rules.are_codes(), F.col("leading_zeros")).otherwise(
        F.col("fitting_count")
    )
    vote_count = F.when(rules.are_codes(), F.col("leading_zeros")).otherwise(
        F.col("value_count")
    )
    column_stats = (
        file_types_df.groupBy("column_name")
        .agg(
            *(
                F.sum(F.when(effective_type == name, match_count).otherwise(0)).alias(
                    name
                )
                for family in _TYPE_FAMILIES
                for name in family
            ),
            *(
                F.sum(count_col).alias(count_col)
                for count_col in ("value_count", "leading_zeros")
            ),
            F.sum(vote_count).alias("votes"),
            F.min("min_length").alias("min_length"),
            F.max("max_length").alias("max_length"),
            F.mode("date_format", deterministic=True).alias("date_format"),
            F.mode("position", deterministic=True).alias("position"),
        )
        .withColumn("are_codes", rules.are_codes())
        .orderBy("position", "column_name")
        .take(rules.max_columns + 1)
    )
    if len(column_stats) > rules.max_columns:
        raise SchemaError(
            f"the files have over {rules.max_columns} different column names; do they all have a header?"
        )

    def resolve_type(stats) -> str:
        if stats.column_name in (known_types or {}):
            return known_types[stats.column_name]
        for family in _TYPE_FAMILIES:
            seen_types = [name for name in family if stats[name]]
            if (
                seen_types
                and not stats.are_codes
                and sum(stats[name] for name in seen_types)
                >= rules.min_share * stats.votes
            ):
                return seen_types[-1]
        return "string"

    return [
        CombinedColumn(stats.column_name, resolve_type(stats), stats.date_format)
        for stats in column_stats
    ]


def read_with_inferred_types(
    extracts: Extracts,
    rules: InferenceRules = InferenceRules(),
    known_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one typed row per data record, using each file's date format. `known_types` overrides inferred types.

    Values that cannot be parsed as their column's type become null and are preserved as `name=text` in `unparsed`.
    """
    file_types_df = materialize(infer_file_types(extracts, rules))
    columns = combine_types(file_types_df, rules, known_types)
    names = F.lit([column.name for column in columns]).cast("array<string>")
    default_formats = F.map_from_arrays(
        names, F.lit([column.date_format for column in columns]).cast("array<string>")
    )
    # The lookup table only needs files whose date format differs from the column's default.
    format_overrides_df = materialize_lookup_table(
        file_types_df.filter(
            F.col("date_format") != default_formats[F.col("column_name")]
        )
        .groupBy("object_name")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("column_name", "date_format"))
            ).alias("formats")
        )
    )
    fields_df = Extracts(
        extracts.files.join(format_overrides_df, "object_name", "left")
    ).fields(
        positions=F.transform(
            names, lambda name: (F.array_position("header", name) - 1).cast("int")
        ),
        formats=F.col("formats"),
    )
    raw_cols = [F.get("texts", index) for index in range(len(columns))]
    parsed_cols = {
        f"value_{index}": _parse_column(raw_cols[index], column)
        for index, column in enumerate(columns)
    }
    unparsed_cols = [
        F.when(F.isnull(parsed_name), F.concat(F.lit(f"{column.name}="), raw_col))
        for column, raw_col, parsed_name in zip(columns, raw_cols, parsed_cols)
        if column.data_type != "string"
    ]
    return (
        fields_df.withColumn("texts", F.transform("positions", field_at))
        .withColumns(parsed_cols)
        .select(
            *RECORD_ID,
            *parsed_cols,
            F.nullif(F.array_join(F.array(*unparsed_cols), ";"), F.lit("")),
        )
        .toDF(*RECORD_ID, *_output_names(columns), "unparsed")
    )


def parse_date(text: Column, date_format: Column) -> Column:
    """Parse a date and optional time using the row's format from `DATE_FORMATS`. Return null on failure."""

    def parse_with_format(row_format: Column) -> Column:
        return F.coalesce(
            *(
                F.when(row_format == pattern, _parse_timestamp(text, pattern))
                for pattern in DATE_FORMATS
            )
        )

    # Inside a lambda the formats are tried one by one, which keeps codegen from inlining them into one huge method.
    return F.transform(F.array(date_format), parse_with_format)[0]


def _resolve_ambiguous_date_formats(candidates_df: DataFrame) -> DataFrame:
    """Add `date_format`: the `best` candidate most common among unambiguous files in the nearest folder scope."""
    first_candidate = F.col("best")[0]
    is_date = first_candidate.isin(*DATE_FORMATS)
    scope_cols = {
        "folder": F.regexp_replace("object_name", r"[^/]*\z", ""),
        "branch": F.substring_index("object_name", "/", 2),
        "everywhere": F.lit(""),
    }
    scoped_df = candidates_df.withColumns(scope_cols)
    scopes = F.explode(
        F.map_from_arrays(F.lit(list(scope_cols)), F.array(*scope_cols))
    ).alias("circle", "place")
    unambiguous_df = scoped_df.filter(is_date & (F.size("best") == 1)).select(
        "column_name", first_candidate.alias("format"), scopes
    )
    counts_df = unambiguous_df.groupBy(
        "column_name", "circle", "place", "format"
    ).count()
    counts_by_format = F.map_from_entries(F.collect_list(F.struct("format", "count")))
    votes_df = materialize_lookup_table(
        counts_df.groupBy("column_name", "circle", "place").agg(
            counts_by_format.alias("votes")
        )
    )
    for name in scope_cols:
        scope_votes_df = (
            votes_df.filter(F.col("circle") == name)
            .drop("circle")
            .toDF("column_name", name, f"{name}_votes")
        )
        scoped_df = scoped_df.join(scope_votes_df, ["column_name", name], "left")

    def build_sort_key(pattern: Column, index: Column) -> Column:
        vote_counts = (
            F.col(f"{name}_votes")[pattern].alias(name) for name in scope_cols
        )
        return F.struct(
            *vote_counts, (-index).alias("preference"), pattern.alias("pattern")
        )

    return scoped_df.withColumn(
        "date_format",
        F.when(is_date, F.array_max(F.transform("best", build_sort_key))["pattern"]),
    )


def _parse_column(text: Column, column: CombinedColumn) -> Column:
    if column.data_type == "string":
        return text
    if column.data_type not in ("date", "timestamp_ntz"):
        return _parse_scalar(text, column.data_type)
    return parse_date(
        text, F.coalesce(F.col("formats")[column.name], F.lit(column.date_format))
    ).cast(column.data_type)


def _parse_scalar(text: Column, data_type: str) -> Column:
    if data_type == "double":
        return parse_number(
            text, r"[+-]?(?:[0-9]{1,18}(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
        )
    return parse_as(
        text,
        {"boolean": "(?i:true|false)", "bigint": "[+-]?[0-9]{1,18}"}[data_type],
        data_type,
    )


def _parse_timestamp(text: Column, pattern: str) -> Column:
    parsed_date = F.try_to_date(
        F.regexp_extract(text, DATE_FORMATS[pattern], 0), pattern
    )
    timestamp_str = F.concat(
        parsed_date.cast("string"),
        F.lit(" "),
        F.regexp_extract(text, _TIME_OF_DAY_PATTERN, 1),
    )
    regex = f"(?![^:]*0000){DATE_FORMATS[pattern]}(?:{_TIME_OF_DAY_PATTERN})?"
    return F.when(matches_pattern(text, regex), timestamp_str.try_cast("timestamp_ntz"))


def _output_names(columns: list[CombinedColumn]) -> list[str]:
    """Return output column names, appending underscores to empty or reserved header names to avoid collisions."""
    reserved_names = {"", "unparsed", *RECORD_ID}
    used_names = reserved_names | {column.name for column in columns}
    names = []
    for column in columns:
        name = column.name
        while column.name in reserved_names and name in used_names:
            name += "_"
        names.append(name)
    return names
