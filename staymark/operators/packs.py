"""Aggregate typical-volume members' activity into *packs*: one row for all members of a task.

A model needs one vector per member, not a row per member and term. A member's log rows are sent to
one task in batches (parcels) and aggregated there as arrays, so they are never shuffled or stored
individually. A pack lists its distinct terms, so only those have to be joined to a vocabulary.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from staymark.functions.terms import UNKNOWN_TOPIC
from staymark.operators.parcels import from_parcels, rebatch_by_bytes, to_parcels
from staymark.operators.terms import CHAPTER, CODE, TOPIC

# Pickle this module by value into task closures, so executors need only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SESSIONS, VISITS, CLAIMS = range(3)

LOG_ROWS_SCHEMA = pa.schema(
    {
        "member_id": pa.int64(),
        "log": pa.int8(),
        "event_ts": pa.timestamp("us"),
        "text": pa.string(),
        "title": pa.string(),
    }
)
PACK_SCHEMA = (
    "member_id long, last_ts timestamp_ntz, terms array<struct<kind: string, term: string>>, "
    "content binary"
)
MEMBERS_SCHEMA = (
    "member_id long, num_app_sessions long, timed_sessions long, active_session_days long, "
    "first_session_ts timestamp_ntz, last_session_ts timestamp_ntz, web_visit_count long, "
    "unique_urls long, unique_titles long, web_active_days long, last_web_visit timestamp_ntz, "
    "claim_count long, unique_icd_codes long, last_claim_date timestamp_ntz, "
    "features map<int, double>"
)

# Regex equivalents of ``extract_visit_topic`` and ``claim_chapter``, applied to the UTF-8 bytes of
# a task's distinct strings.
_TOPIC_PATTERN = r"^[^.]*\.[^./]*/(?P<term>[^./]*)"
_CHAPTER_PATTERN = r"^(?P<term>(?s:.)[\x80-\xBF]*)"

_MICROS_PER_DAY = 86_400_000_000
_TIMESTAMP_TYPE = pa.timestamp("us")


def deal_members(
    batches: Iterable[pa.RecordBatch], tasks: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition ``LOG_ROWS_SCHEMA`` rows by member into parcels for ``tasks`` partitions."""
    for batch in rebatch_by_bytes(batches):
        rows = pa.record_batch(batch.columns, schema=LOG_ROWS_SCHEMA)
        # Apply the SplitMix64 finaliser so that patterned IDs are still distributed evenly.
        hashes = rows["member_id"].to_numpy().view(np.uint64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(factor)
        yield to_parcels(
            rows, (hashes >> np.uint64(32)).astype(np.uint32) % np.uint32(tasks)
        )


def pack_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition holding all of its members' log rows into one ``PACK_SCHEMA`` row.

    The input is the parcels produced by ``deal_members``. The pack's ``member_id`` is that of an
    arbitrary member in it, and ``last_ts`` is its latest event timestamp.
    """
    if not (batches := list(from_parcels(batches, LOG_ROWS_SCHEMA))):
        return
    rows = pa.Table.from_batches(batches)
    member_idx, member_ids = _factorize(rows["member_id"])
    text_cols = {
        name: _dictionary_encode(rows[name].cast(pa.large_string()))
        for name in ("text", "title")
    }
    timestamps = rows["event_ts"].combine_chunks()
    log_types = rows["log"].to_numpy()
    encoded = pa.record_batch(
        {"member": member_idx, "event_ts": timestamps, **text_cols}
    )
    app, web, claims = (
        _Log(encoded.take(np.flatnonzero(log_types == log_type)), len(member_ids))
        for log_type in (SESSIONS, VISITS, CLAIMS)
    )
    urls = web.texts("text")
    codes = claims.texts("text")
    sources = {
        TOPIC: (web, _extract_terms(urls, _TOPIC_PATTERN, UNKNOWN_TOPIC)),
        CHAPTER: (claims, _extract_terms(codes, _CHAPTER_PATTERN)),
        CODE: (claims, codes),
    }
    terms, term_counts = _build_term_counts(sources, len(member_ids))
    members = pa.record_batch(
        {
            "member_id": member_ids,
            "num_app_sessions": app.count(),
            "timed_sessions": app.count(app.timed),
            "active_session_days": app.days(),
            "first_session_ts": app.time(np.minimum),
            "last_session_ts": app.time(np.maximum),
            "web_visit_count": web.count(),
            "unique_urls": web.different(urls),
            "unique_titles": web.different(web.texts("title")),
            "web_active_days": web.days(),
            "last_web_visit": web.time(np.maximum),
            "claim_count": claims.count(),
            "unique_icd_codes": claims.different(codes),
            "last_claim_date": claims.time(np.maximum),
            "cells": term_counts,
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, members.schema) as writer:
        writer.write(members)
    yield pa.record_batch(
        {
            "member_id": member_ids[:1],
            "last_ts": pa.repeat(pc.max(rows["event_ts"]), 1),
            "terms": pa.ListArray.from_arrays([0, len(terms)], terms),
            "content": [sink.getvalue().to_pybytes()],
        }
    )


def unpack_members(pack: pa.Table, positions: pa.Table) -> pa.Table:
    """Deserialize one pack into ``MEMBERS_SCHEMA`` rows, mapping vocabulary terms to features.

    ``positions`` has ``(place, count_position, ratio_position)``, where ``place`` is an index into
    the pack's ``terms``.
    """
    members = pa.ipc.open_stream(pack["content"][0].as_buffer()).read_next_batch()
    term_counts = members["cells"]
    member_idx = term_counts.value_parent_indices().to_numpy().repeat(2)
    term_idx, counts, totals = (
        field.to_numpy() for field in term_counts.values.flatten()
    )
    position_lookup = np.full((term_idx.max(initial=0) + 1, 2), -1, np.int32)
    for i, name in enumerate(("count_position", "ratio_position")):
        position_lookup[positions["place"].to_numpy(), i] = (
            positions[name].fill_null(-1).to_numpy()
        )
    keys = position_lookup.take(term_idx, axis=0).ravel()
    values = np.column_stack([counts, counts / totals]).ravel()
    has_position = keys >= 0
    offsets = _offsets(member_idx[has_position], len(members))
    features = pa.MapArray.from_arrays(
        offsets, keys[has_position], values[has_position]
    )
    return pa.table(members.drop_columns("cells").append_column("features", features))


class _Log:
    """Aggregations over one log, by member index. Results are null for members with no rows."""

    def __init__(self, rows: pa.RecordBatch, members: int):
        self._rows = rows
        self._member = rows["member"].to_numpy()
        self._micros = rows["event_ts"].drop_null().cast(pa.int64()).to_numpy()
        self.timed = self._member[
            rows["event_ts"].is_valid().to_numpy(zero_copy_only=False)
        ]
        self.sizes = np.bincount(self._member, minlength=members)

    def count(self, member_idx: np.ndarray | None = None) -> pa.Array:
        """Count each member's rows, or their occurrences in ``member_idx`` if given."""
        counts = (
            self.sizes
            if member_idx is None
            else np.bincount(member_idx, minlength=len(self.sizes))
        )
        return pa.array(counts, mask=self.sizes == 0)

    def days(self) -> pa.Array:
        """Count distinct event dates per member."""
        epoch_days = self._micros // _MICROS_PER_DAY
        return self.count(
            _count_pairs(self.timed, epoch_days - epoch_days.min(initial=0))[0]
        )

    def different(self, values: pa.DictionaryArray) -> pa.Array:
        """Count distinct non-null values per member."""
        return self.count(self.tally(values)[0])

    def time(self, agg_func: np.ufunc) -> pa.Array:
        """Return each member's earliest or latest timestamp, depending on ``agg_func``."""
        micros = np.zeros(len(self.sizes), np.int64)
        is_null = np.ones(len(self.sizes), bool)
        micros[self.timed], is_null[self.timed] = self._micros, False
        agg_func.at(micros, self.timed, self._micros)
        return pa.array(micros, _TIMESTAMP_TYPE, mask=is_null)

    def texts(self, column: str) -> pa.DictionaryArray:
        """Return a string column with its dictionary compacted to the values in this log."""
        return _compact_dictionary(self._rows[column])

    def tally(
        self, values: pa.DictionaryArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count (member index, dictionary index) pairs, given one value per row; skip nulls."""
        is_valid = values.is_valid().to_numpy(zero_copy_only=False)
        return _count_pairs(
            self._member[is_valid], values.indices.drop_null().to_numpy()
        )


def _extract_terms(
    values: pa.DictionaryArray, pattern: str, default: str | None = None
) -> pa.Array:
    """Extract a term from each value with ``pattern``, using ``default`` for null or no match."""
    distinct = pa.concat_arrays([values.dictionary, pa.nulls(1, pa.large_string())])
    [matches] = pc.extract_regex(distinct.cast(pa.large_binary()), pattern).flatten()
    encoded = matches.dictionary_encode(null_encoding="encode")
    terms = [
        default if term is None else term.decode(errors="replace")
        for term in encoded.dictionary.to_pylist()
    ]
    term_lookup = (
        pa.array(terms, pa.large_string()).dictionary_encode().take(encoded.indices)
    )
    return _compact_dictionary(
        term_lookup.take(values.indices.fill_null(len(values.dictionary)))
    )


def _compact_dictionary(values: pa.DictionaryArray) -> pa.DictionaryArray:
    used = values.indices.dictionary_encode()
    return pa.DictionaryArray.from_arrays(
        used.indices, values.dictionary.take(used.dictionary)
    )


def _build_term_counts(
    sources: dict[str, tuple[_Log, pa.Array]], members: int
) -> tuple[pa.Array, pa.Array]:
    """Return the distinct terms and each member's list of (term index, count, log row total)."""
    parts, kinds, dictionaries = [], [], []
    for kind, (log, row_terms) in sources.items():
        (member_idx, term_idx, counts), distinct = (
            log.tally(row_terms),
            row_terms.dictionary,
        )
        parts.append(
            np.stack(
                [member_idx, term_idx + len(kinds), counts, log.sizes.take(member_idx)]
            )
        )
        kinds += [kind] * len(distinct)
        dictionaries.append(distinct.cast(pa.string()))
    term_counts = np.hstack(parts).astype(np.int32)
    member_idx, *fields = term_counts.take(
        term_counts[0].argsort(kind="stable"), axis=1
    )
    entries = pa.StructArray.from_arrays(fields, ["place", "mentions", "total"])
    terms = [pa.array(kinds, pa.string()), pa.concat_arrays(dictionaries)]
    return (
        pa.StructArray.from_arrays(terms, ["kind", "term"]),
        pa.ListArray.from_arrays(_offsets(member_idx, members), entries),
    )


def _dictionary_encode(values: pa.ChunkedArray) -> pa.DictionaryArray:
    chunks = values.dictionary_encode().chunks
    indices = pa.concat_arrays([chunk.indices for chunk in chunks])
    return pa.DictionaryArray.from_arrays(indices, chunks[-1].dictionary, safe=False)


def _factorize(values: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    encoded = _dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def _count_pairs(
    member_idx: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (member index, non-negative integer value) pairs and their counts."""
    stride = values.max(initial=0) + 1
    pairs, counts = np.unique(member_idx * stride + values, return_counts=True)
    return *np.divmod(pairs, stride), counts


def _offsets(member_idx: np.ndarray, members: int) -> np.ndarray:
    return np.append(0, np.bincount(member_idx, minlength=members).cumsum()).astype(
        np.int32
    )
