"""A content-addressed archive of WARC records.

The `payloads` table stores each distinct payload once, keyed by its SHA-256 address. The `heads` table stores each
record's raw header bytes and the address of its payload. Joining them reconstructs the records byte for byte.

Payloads are deduplicated using only their digests, so copies of a frequent payload are never shuffled to one task.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.warc_records import address_of, field
from tallyworks.operators.joins import lookup_join, prefilter_by_keys
from tallyworks.sources.versioned import VersionedTable
from tallyworks.sources.workspace import materialize

_RECORD_KEYS = ["source", "offset", "seal"]
_EMPTY_VALUES = {"source": "", "offset": 0, "head": b"", "payload": b""}
_HEAD_SCHEMA = "source string, offset long, seal binary, head binary, fault string, address binary, size long, checksum long"
_PAYLOAD_SCHEMA = "address binary, size long, checksum long, payload binary"

# Maps a revisit's reference fields to the fields they must match on the target record, most specific first.
_REFERENCE_FIELDS = {
    ("WARC-Refers-To",): ("WARC-Record-ID",),
    ("WARC-Refers-To-Target-URI", "WARC-Refers-To-Date"): (
        "WARC-Target-URI",
        "WARC-Date",
    ),
    ("WARC-Payload-Digest",): ("WARC-Payload-Digest",),
}


class ArchiveError(RuntimeError):
    """Raised when different payloads hash to the same address."""


class WebArchive:
    """An archive stored in a folder shared by all executors. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.heads = VersionedTable(spark, f"{folder}/heads", schema=_HEAD_SCHEMA)
        self.payloads = VersionedTable(
            spark, f"{folder}/payloads", schema=_PAYLOAD_SCHEMA
        )

    def add(self, records: DataFrame) -> None:
        """Ingest rows from `warc_files.read`, including faulty ones. The input is read twice; extra columns are ignored.

        Payloads are equal if their address, size and an independent checksum match. If only the address matches,
        `ArchiveError` is raised and nothing is stored. Records already archived from the same location are skipped,
        and payloads are committed before their headers, so an interrupted call is safe to retry. Duplicate rows are
        stored once. A null source, head or payload defaults to empty, a null offset to 0. Empty input adds nothing.
        """
        payload = F.col("payload")
        size = F.octet_length("payload").cast("long")
        identity_cols = {
            "address": address_of(payload),
            "size": size,
            "checksum": F.xxhash64(payload),
        }
        filled_cols = (
            F.coalesce(name, F.lit(default)).alias(name)
            for name, default in _EMPTY_VALUES.items()
        )
        hashed = records.select(*filled_cols, "fault").withColumns(identity_cols)
        hashed = hashed.withColumn("seal", address_of(F.concat("head", "address")))
        heads = materialize(hashed.select(*self.heads.read().columns))

        duplicates = self._sharing_a_payload(heads)
        new_payloads = hashed.join(
            duplicates.filter("is_needless"), _RECORD_KEYS, "anti"
        )
        if not duplicates.filter("count > 1").isEmpty():
            new_payloads = new_payloads.dropDuplicates(["address"])
            heads = heads.dropDuplicates(_RECORD_KEYS)
        self.payloads.append(new_payloads.select(*self.payloads.read().columns))
        self.heads.append(
            heads.join(self.heads.read(), _RECORD_KEYS, "anti")
            if self.heads.version
            else heads
        )

    def records(self, condition: Column | None = None) -> DataFrame:
        """Return `source, offset, head, payload, fault` as ingested, plus `content` and `revisited_head`.

        For a revisit, the last two are the payload and header of the referenced record, or null if it is not in the
        archive. The reference is a record ID, or else a URI and date, or else the revisit's own payload digest.
        If several records match, the first by location is used, with faulty ones ranked last. For other records,
        `content` is their own payload. Every row is verified against its digests, and a corrupt row fails the job.

        `condition` filters on `source`, `offset`, `head` and `fault`. If it selects few records, only their
        payloads are shuffled. Selected revisits are still resolved against all records.
        """
        heads = self.heads.read()
        is_revisit = field("head", "WARC-Type").eqNullSafe("revisit") & (
            F.col("size") == 0
        )
        originals = heads.filter(~is_revisit).withColumn(
            "content_address", F.col("address")
        )
        is_selected = F.lit(True) if condition is None else condition
        revisits = self._resolved(heads.filter(is_revisit & is_selected), originals)
        selected = originals.filter(is_selected).unionByName(
            revisits, allowMissingColumns=True
        )
        contents = (
            self.payloads.read()
            .select("address", "payload")
            .toDF("content_address", "content")
        )
        if condition is not None:
            selected = materialize(selected)
            contents = prefilter_by_keys(contents, selected, ["content_address"])
        joined = lookup_join(selected, contents, ["content_address"], "left")

        is_intact = _has_valid_seal() & address_of(F.col("content")).eqNullSafe(
            F.col("content_address")
        )
        error_message = F.format_string(
            "the archive's copy of the record at %d in %s is damaged",
            "offset",
            "source",
        )
        verified = joined.filter(
            F.when(is_intact, True).otherwise(F.raise_error(error_message))
        )
        payload = (
            F.when(F.col("size") > 0, F.col("content"))
            .otherwise(F.lit(b""))
            .alias("payload")
        )
        return verified.select(
            "source", "offset", "head", payload, "fault", "content", "revisited_head"
        )

    def damaged(self) -> DataFrame:
        """Return `source, offset, damage` for records whose `head` or `payload` is missing or fails its digest check.

        Payloads are verified during the scan, so only their addresses are shuffled.
        """
        intact = materialize(
            self._intact_payloads().select("address", F.lit(True).alias("is_there"))
        )
        damage = (
            F.when(~_has_valid_seal(), "head")
            .when(F.col("is_there").isNull(), "payload")
            .alias("damage")
        )
        joined = lookup_join(self.heads.read(), intact, ["address"], "left")
        return joined.select("source", "offset", damage).filter("damage IS NOT NULL")

    def repair(self, records: DataFrame) -> None:
        """Rewrite both tables without their corrupt rows, then `add` the replacement records.

        Any record with a matching payload restores it for all records that share it. A corrupt header is lost
        unless it is supplied again.
        """
        self.payloads.replace(self._intact_payloads())
        self.heads.replace(self.heads.read().filter(_has_valid_seal()))
        self.add(records)

    def _intact_payloads(self) -> DataFrame:
        return self.payloads.read().filter(
            address_of(F.col("payload")) == F.col("address")
        )

    def _sharing_a_payload(self, heads: DataFrame) -> DataFrame:
        """Return the keys of records with a duplicate payload, and the row `count` for each key.

        `is_needless` marks a copy whose payload is already stored or is supplied by an earlier record.
        """
        identity_cols = ["address", "size", "checksum"]
        incoming = heads.select(*identity_cols, F.struct(*_RECORD_KEYS).alias("place"))
        combined = incoming.unionByName(
            self.payloads.read().select(*identity_cols), allowMissingColumns=True
        )
        duplicate_groups = combined.groupBy("address").agg(
            F.count("*").alias("claims"),
            F.when(F.count("place") == F.count("*"), F.min("place")).alias("keeper"),
            (
                (F.min("size") == F.max("size"))
                & (F.min("checksum") == F.max("checksum"))
            ).alias("agreed"),
        )
        duplicate_groups = materialize(duplicate_groups.filter("claims > 1"))
        if (
            collision := duplicate_groups.filter("NOT agreed")
            .select(F.hex("address"))
            .first()
        ):
            raise ArchiveError(f"different payloads have the address {collision[0]}")
        is_redundant = (~F.col("place").eqNullSafe(F.col("keeper"))).alias(
            "is_needless"
        )
        duplicates = lookup_join(incoming, duplicate_groups, ["address"]).select(
            "place.*", is_redundant
        )
        return materialize(duplicates.groupBy(*duplicates.columns).count())

    def _resolved(self, revisits: DataFrame, originals: DataFrame) -> DataFrame:
        """Resolve revisits against the original records, adding `content_address` and `revisited_head`."""
        revisits = materialize(
            revisits.withColumn(
                "target", F.coalesce(*_build_reference_keys(_REFERENCE_FIELDS))
            )
        )
        candidates = originals.withColumn(
            "target",
            F.explode(
                F.array_compact(
                    F.array(*_build_reference_keys(_REFERENCE_FIELDS.values()))
                )
            ),
        )
        candidates = lookup_join(
            candidates,
            materialize(revisits.select("target").distinct()),
            ["target"],
            "semi",
        )
        best_match = F.min(
            F.struct(F.col("fault").isNotNull(), *_RECORD_KEYS, "address", "head")
        )
        targets = candidates.groupBy("target").agg(
            best_match["address"].alias("content_address"),
            best_match["head"].alias("revisited_head"),
        )
        return materialize(
            lookup_join(revisits, materialize(targets), ["target"], "left").drop(
                "target"
            )
        )


def _has_valid_seal() -> Column:
    return F.coalesce(
        address_of(F.concat("head", "address")) == F.col("seal"), F.lit(False)
    )


def _build_reference_keys(field_groups: Iterable[tuple[str, ...]]) -> list[Column]:
    """Build one join key per field group from its index and header values. The key is null if a field is missing."""
    return [
        F.concat(
            F.lit(str(index)),
            *(F.concat(F.lit("\r"), field("head", name)) for name in names),
        )
        for index, names in enumerate(field_groups)
    ]
