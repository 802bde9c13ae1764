"""Comment dumps: text files with one JSON object per line.

Jobs work on a DataFrame of lines with `line_id`, `file_name` and `raw_line`, so that a malformed line can be
traced to its source.
"""

import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from fnmatch import fnmatchcase
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.functions import times
from tallyworks.sources import files, json_values, schemas, text_files
from tallyworks.sources.documents import parse_objects

# File name format for monthly dumps, with %Y for the year and %m for the month.
MONTHLY_FILE_NAME_FORMAT = "comments_%Y-%m.json"
# Searching a line for more substrings than this would cost about as much as parsing it.
MAX_SEARCHES_PER_LINE = 6

_DUMP_PARTITION_PREFIX = "file_name="
_EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DumpFiles:
    """The dumps under one or more `paths` whose names match `pattern`.

    Each path is a file, a folder (searched recursively), or a glob matching either, such as `dumps/*/comments_*.json`.
    A dump is either a single plain or compressed file, named without its codec suffix, or a set of part files
    under `file_name=NAME/`. Files with the same name in different folders belong to the same dump.

    In `numbered` dumps, each line starts with its ID and a tab. Otherwise the ID is a hash of the dump name and the
    line text, so it is stable however the file is compressed, split or read, and duplicate lines share an ID.
    """

    spark: SparkSession
    paths: str | Sequence[str]
    pattern: str = "*"
    numbered: bool = False

    @classmethod
    def restore(
        cls,
        lines: DataFrame,
        path: str,
        numbered: bool = False,
        compression: str = "none",
    ) -> "DumpFiles":
        """Restore dump files to a new folder from an archived table of lines."""
        # A line feed would split the record; a carriage return is equivalent in JSON and keeps it on one line.
        text = F.replace("raw_line", F.lit("\n"), F.lit("\r"))
        if numbered:
            text = F.concat_ws("\t", F.col("line_id").cast("string"), text)
        lines.select("file_name", text).write.partitionBy("file_name").text(
            path, compression
        )
        return cls(lines.sparkSession, path, numbered=numbered)

    def names(self) -> list[str]:
        return sorted(set(self.files().values()))

    def lines(
        self, names: Collection[str] | None = None, reread: bool = False
    ) -> DataFrame:
        """Read the lines of the named dumps (all by default) into one DataFrame, without opening any other dump.

        Large compressed files are repartitioned across tasks. With `reread`, they are also decompressed only once.
        """
        selected_paths = [
            path
            for path, name in self.files().items()
            if names is None or name in names
        ]
        lines = text_files.read_lines(
            self.spark, selected_paths, _source_dump_name().alias("file_name"), reread
        )
        line_id = F.xxhash64("file_name", "value")
        raw_line = F.col("value")
        if self.numbered:
            parts = F.split("value", "\t", 2)
            line_id = F.get(parts, 0).cast("long")
            raw_line = F.get(parts, 1)
        return lines.select(
            line_id.alias("line_id"), "file_name", raw_line.alias("raw_line")
        )

    def files(self) -> dict[str, str]:
        """Return a mapping of file path to dump name for all matching dumps."""
        candidate_paths = text_files.glob_files(
            self.spark, [self.paths] if isinstance(self.paths, str) else self.paths
        )
        names_by_path, paths_by_stem = {}, {}
        for path in candidate_paths:
            name = _dump_name_from_path(path)
            if fnmatchcase(name, self.pattern) or fnmatchcase(
                path.rpartition("/")[2], self.pattern
            ):
                if (
                    existing_path := paths_by_stem.setdefault(
                        text_files.strip_codec_suffix(path), path
                    )
                ) != path:
                    raise ValueError(
                        f"{existing_path} and {path} are the same dump, whose comments would count twice"
                    )
                names_by_path[path] = name
        return names_by_path


def _dump_name_from_path(path: str) -> str:
    *_, folder, file_name = path.split("/")
    if not folder.startswith(_DUMP_PARTITION_PREFIX):
        return text_files.strip_codec_suffix(file_name)
    name = unquote(folder.removeprefix(_DUMP_PARTITION_PREFIX))
    return "" if name == _EMPTY_PARTITION_VALUE else name


def _source_dump_name() -> Column:
    """Return the dump name of each row's source file, mirroring `_dump_name_from_path`.

    Spark URL-encodes the partition value and then the whole path, so the value is decoded twice.
    """
    folder = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    encoded_name = F.substr(folder, F.lit(len(_DUMP_PARTITION_PREFIX) + 1))
    return (
        F.when(
            ~folder.startswith(_DUMP_PARTITION_PREFIX),
            text_files.source_name_without_codec(),
        )
        .when(encoded_name == _EMPTY_PARTITION_VALUE, "")
        .otherwise(files.url_decode_path(files.url_decode_path(encoded_name)))
    )


def parse_lines(
    lines: DataFrame, fields: Iterable[str] = tuple(schemas.COMMENT_FIELDS)
) -> DataFrame:
    """Add the requested comment fields to each line, plus a `fault` column ("blank", "malformed" or null)."""
    field_types = schemas.select_fields(schemas.COMMENT_FIELDS, fields)
    columns = {name: F.col(f"comment.{name}") for name in field_types}
    if "edited" in field_types:
        # Dumps store `edited` as either a boolean or the edit timestamp.
        field_types["edited"] = schemas.STRING
        columns["edited"] = ~columns["edited"].isin("false", "0")
    parsed = parse_objects(
        lines, F.col("raw_line"), schemas.to_struct_type(field_types), "comment"
    )
    is_blank = F.coalesce(F.trim("raw_line"), F.lit("")) == ""
    parse_error = F.when(
        F.col("comment").isNull(), F.when(is_blank, "blank").otherwise("malformed")
    )
    return parsed.withColumns({"fault": parse_error, **columns}).drop("comment")


def parse_comments(
    lines: DataFrame, fields: Iterable[str] = tuple(schemas.COMMENT_FIELDS)
) -> DataFrame:
    """Return the requested fields of each well-formed line, with its `line_id` and `file_name`."""
    return (
        parse_lines(lines, fields)
        .filter(F.col("fault").isNull())
        .drop("fault", "raw_line")
    )


def parse_custom_fields(
    lines: DataFrame, schema: StructType | str | None = None
) -> DataFrame:
    """Parse arbitrary JSON fields, returning `line_id` and `fields` for each well-formed line.

    With a schema, which may be nested, `fields` is a struct in which missing values and JSON type mismatches are
    null. Without one, it maps each key to its string value, or to compact JSON for non-string values.
    """
    members = F.col("members")
    valid_lines = json_values.parse_members(lines, F.col("raw_line"), "members").filter(
        members.isNotNull()
    )
    if schema is None:
        fields = json_values.to_text_map(members)
    else:
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        fields = F.struct(*json_values.extract_fields(members, struct_type))
    return valid_lines.select("line_id", fields.alias("fields"))


def prefilter_lines_by_date(lines: DataFrame, days: Iterable[date]) -> DataFrame:
    """Filter out most lines that fall outside `days`, without parsing them.

    A line is kept if it contains an epoch timestamp prefix for one of the days, or any Unicode-escaped digit.
    """
    epoch_prefixes = {str(epoch)[:-5] for day in days for epoch in times.day_span(day)}
    while len(epoch_prefixes) > MAX_SEARCHES_PER_LINE:
        epoch_prefixes = {prefix[:-1] for prefix in epoch_prefixes}
    return lines.filter(
        reduce(
            or_, map(F.col("raw_line").contains, [*sorted(epoch_prefixes), r"\u003"])
        )
    )


def format_dump_name(month: date, name_format: str = MONTHLY_FILE_NAME_FORMAT) -> str:
    return month.strftime(name_format)


def parse_dump_month(
    name: str, name_format: str = MONTHLY_FILE_NAME_FORMAT
) -> date | None:
    """Parse the month from a dump name, or return None if the name does not match `name_format` exactly."""
    try:
        month = datetime.strptime(name, name_format).date()
    except ValueError:
        return None
    return month if format_dump_name(month, name_format) == name else None


def is_in_expected_dump(
    epoch: Column, name_format: str = MONTHLY_FILE_NAME_FORMAT
) -> Column:
    """Check whether a line's `file_name` matches the dump name for the month of `epoch`."""
    month_label = times.month_label(epoch)
    substitutions = {
        "%Y": F.substring(month_label, 1, 4),
        "%m": F.substring(month_label, 6, 2),
    }
    return F.col("file_name") == F.concat(
        *(
            substitutions.get(part, F.lit(part))
            for part in re.split("(%[Ym])", name_format)
        )
    )
