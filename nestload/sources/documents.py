"""Untyped JSON documents and the records inside them.

A document is one API payload: usually an object holding the record array
under a data key next to metadata, sometimes a bare array, sometimes text that
does not parse.  Its text is walked once, one record at a time, so documents
may have any size that a row can hold, and records and metadata keep the exact
text they came with.  Everything happens within one row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType

from nestload.functions import parse_timestamp_utc
from nestload.functions import json_text as jt

CORRUPT = "_corrupt_record"
RECORD_FIELDS = {"text": "string", "property_id": "string", "date": "string", "canonical": "string", "fingerprint": "bigint", "stamped": "string"}
RECORDS_TYPE = "array<struct<" + ",".join(f"{n}:{t}" for n, t in RECORD_FIELDS.items()) + ">>"
DOCUMENT_TYPE = f"struct<kind:string,head:string,tail:string,records:{RECORDS_TYPE}>"


def _field_text(value: Any, name: str | None) -> str | None:
    """A field of a record as text: strings as they are, other values as canonical JSON."""
    found = value.get(name) if isinstance(value, dict) else None
    if found is None or isinstance(found, str):
        return found if found is None else jt.valid_text(found)
    written = jt.json.dumps(found)
    return jt.canonical_text(found, written)


class DocumentSplitter:
    """Takes one document apart: its kind, its records, and the text before and after the record array."""

    def __init__(self, data_key: str | None, date_key: str | None, canonical: bool, fingerprint: bool):
        self.data_key, self.date_key = data_key, date_key
        self.canonical, self.fingerprint = canonical, fingerprint

    def split(self, text: str | None) -> tuple[str, str | None, str | None, list[tuple] | None]:
        self.records, self.span = None, None
        try:
            kind = self._walk(text or "")
        except (ValueError, RecursionError):
            return "invalid", None, None, None
        if self.span is None:
            return kind, None, None, None
        return kind, text[:self.span[0]] + "[", "]" + text[self.span[1]:], self.records

    def _walk(self, text: str) -> str:
        at = jt.skip_blank(text, 0)
        first = text[at:at + 1]
        if first == "{":
            kind, end = "object", [end for _, _, end in jt.members(text, at, self._member_end)][-1]
        elif first == "[":
            kind, end = "array", self._read_array(text, at, keep=self.data_key is None)
        else:
            kind, end = "scalar", jt.value_end("", text, at)
        if jt.skip_blank(text, end) != len(text):
            raise ValueError("text after the document")
        return kind

    def _member_end(self, key: str, text: str, at: int) -> int:
        if key != self.data_key:
            return jt.value_end(key, text, at)
        self.records, self.span = None, None  # of a repeated key the last value counts
        return self._read_array(text, at, keep=True) if text[at:at + 1] == "[" else jt.value_end(key, text, at)

    def _read_array(self, text: str, at: int, keep: bool) -> int:
        found = []
        for start, end, value in jt.elements(text, at):
            if keep and end > start:
                found.append(self._record(text[start:end], value))
        if keep:
            self.records, self.span = found, (at, end)
        return end

    def _record(self, text: str, value: Any) -> tuple:
        canonical = jt.canonical_text(value, text) if self.canonical or self.fingerprint else None
        mark = jt.fingerprint(canonical) if self.fingerprint else None
        marked_before = self.fingerprint and isinstance(value, dict) and "fingerprint" in value
        return (
            text, _field_text(value, "property_id"), _field_text(value, self.date_key), canonical if self.canonical else None,
            mark, jt.with_member(text, "fingerprint", str(mark)) if marked_before else None,
        )


def split_document(
    body: Column | str, data_key: Column, date_key: Column, canonical: bool = False, fingerprint: bool = False
) -> Column:
    """A document's kind, records and surrounding text, under its own data key and date key.

    A null data key means that the document itself is the record array.
    """

    def split(bodies: pa.Array, data_keys: pa.Array, date_keys: pa.Array) -> pa.Array:
        kinds, heads, tails, offsets, records, total = [], [], [], [], [], 0
        for text, *keys in zip(bodies, data_keys.to_pylist(), date_keys.to_pylist(), strict=True):
            kind, head, tail, found = DocumentSplitter(*keys, canonical, fingerprint).split(text.as_py())
            kinds.append(kind), heads.append(head), tails.append(tail)
            offsets.append(total if found is not None else None)
            records.append(found or [])
            total += len(found or [])
        rows = [row for found in records for row in found]
        types = {"string": pa.string(), "bigint": pa.int64()}
        fields = [pa.array([row[i] for row in rows], types[t]) for i, t in enumerate(RECORD_FIELDS.values())]
        structs = pa.StructArray.from_arrays(fields, names=list(RECORD_FIELDS))
        lists = pa.ListArray.from_arrays(pa.array([*offsets, total], pa.int32()), structs)
        texts = [pa.array(c, pa.string()) for c in (kinds, heads, tails)]
        return pa.StructArray.from_arrays([*texts, lists], names=["kind", "head", "tail", "records"])

    # Not deterministic, so that no filter on the result runs the split a second time.
    return F.arrow_udf(split, DOCUMENT_TYPE).asNondeterministic()(body, data_key, date_key)


def parse_documents(
    docs: DataFrame,
    body: str = "body",
    data_key: Column | str | None = "properties",
    date_key: Column | str | None = "last_update",
    canonical: bool = False,
    fingerprint: bool = False,
) -> DataFrame:
    """Add ``kind`` ('object', 'array', 'scalar', 'invalid'), ``records``, ``head`` and ``tail``.

    ``records`` is the array under ``data_key`` (or the document itself when that is
    null and it is a bare array): text exactly as written, property_id and date (the
    field under ``date_key``) as text, and canonical text and fingerprint if asked for;
    with the latter, ``stamped`` is the text of a record that already had a ``fingerprint``
    field, with the new one in its place.
    ``head`` and ``tail`` are the document's text up to and from the array's brackets.
    Keys may be columns, one for each document.  A missing key, a non-array value or an
    unparseable body gives nulls, never an error.
    """
    keys = [k if isinstance(k, Column) else F.lit(k).cast("string") for k in (data_key, date_key)]
    with_doc = docs.withColumn("_doc", split_document(body, *keys, canonical=canonical, fingerprint=fingerprint))
    return with_doc.select(*docs.columns, "_doc.kind", "_doc.records", "_doc.head", "_doc.tail")


Stage = Callable[[Column], dict[str, Column]]


def unwrap_records(
    docs: DataFrame,
    keep: list[str],
    data_key: Column | str | None = "properties",
    derive: list[Stage] | None = None,
    invalid_documents: bool = False,
    date_key: Column | str | None = "last_update",
    canonical: bool = False,
    fingerprint: bool = False,
) -> DataFrame:
    """One row per record of each document: ``keep`` columns, ``pos`` (0-based),
    ``record`` (its text as written), ``property_id``, ``date``, ``canonical`` and
    ``fingerprint`` (see ``parse_documents``) and the columns of every ``derive`` stage.

    With ``invalid_documents``, a document that does not parse also gives one
    row, with ``pos`` null and its whole body as ``record``, and a ``kind``
    column tells the two apart; documents are then parsed in a single pass.

    Each stage maps an element (a struct with ``text``, the other record fields and
    those of earlier stages) to new fields, and runs as its own ``transform``
    before the records are exploded.  Staging matters: inside one lambda a
    repeated expression is evaluated each time it appears, while a field of an
    earlier stage is computed once.  Filters on derived columns refer to the
    generator's output and stay above it, so a typed parse runs once per record.
    """
    parsed = parse_documents(docs, data_key=data_key, date_key=date_key, canonical=canonical, fingerprint=fingerprint)
    items = F.col("records")
    if invalid_documents:
        body, *others = RECORD_FIELDS.items()
        whole = F.struct(F.col("body").alias(body[0]), *[F.lit(None).cast(t).alias(n) for n, t in others])
        items = F.when(F.col("kind") == "invalid", F.array(whole)).otherwise(items)
    names: list[str] = []
    for stage in derive or []:
        prior = [*RECORD_FIELDS, *names]
        items = F.transform(items, _stage_element(stage, prior))
        names += list(stage(F.col("x")).keys())
    kind = ["kind"] if invalid_documents else []
    pos = F.col("pos").cast("int")
    if invalid_documents:
        pos = F.when(F.col("kind") != "invalid", pos)
    return parsed.select(*keep, *kind, F.posexplode(items).alias("pos", "r")).select(
        *keep,
        *kind,
        pos.alias("pos"),
        F.col("r.text").alias("record"),
        *[F.col(f"r.{n}") for n in list(RECORD_FIELDS)[1:] if n not in names],
        *[F.col(f"r.{n}").alias(n) for n in names],
    )


def _stage_element(stage: Stage, prior: list[str]) -> Callable[[Column], Column]:
    """One-argument lambda for ``transform``: keep the prior fields, add the stage's."""

    def element(x: Column) -> Column:
        fields = stage(x)
        return F.struct(*[x.getField(n).alias(n) for n in prior], *[c.alias(n) for n, c in fields.items()])

    return element


def typed_derivation(schema: StructType, with_date: bool = False) -> list[Stage]:
    """Stages deriving ``typed`` (the record read against ``schema``), then
    ``schema_mismatch`` and, with ``with_date``, ``last_update_ts`` (the record's
    parsed date)."""
    full = typed_schema_with_corrupt(schema)
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}

    def read(x: Column) -> dict[str, Column]:
        return {"typed": F.from_json(x.getField("text"), full, options)}

    def judge(x: Column) -> dict[str, Column]:
        typed = x.getField("typed")
        out = {"schema_mismatch": typed.getField(CORRUPT).isNotNull() | (x.getField("text").isNotNull() & typed.isNull())}
        if with_date:
            out["last_update_ts"] = parse_timestamp_utc(x.getField("date"))
        return out

    return [read, judge]


def typed_schema_with_corrupt(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(CORRUPT, StringType(), True)])


def read_typed(records: DataFrame, schema: StructType, record: str = "record", alias: str = "typed") -> DataFrame:
    """Read each JSON record against a declared schema.

    Undeclared fields vanish and missing ones are null.  ``schema_mismatch`` is
    true when a declared field holds a value of the wrong type (for example
    ``"price": "high"``); such a record keeps its well-typed fields.
    """
    full = typed_schema_with_corrupt(schema)
    typed = F.from_json(F.col(record), full, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    return records.withColumn(alias, typed).withColumn(
        "schema_mismatch",
        F.col(f"{alias}.{CORRUPT}").isNotNull() | (F.col(record).isNotNull() & F.col(alias).isNull()),
    )
