"""Parse HTML reports into tables and rows. This is the only settlement step that runs in Python."""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from haulpay.functions import markup
from haulpay.report_format import (
    HEADER_ROW_INDEX,
    JOB_CELL_INDEX,
    REQUIRED_HEADERS,
    TOTAL_LABEL,
)
from haulpay.session import use_small_batches

# Pickle the markup module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)

_ROW_SCHEMA = "table_idx bigint, row_idx bigint, th array<string>, td array<string>, row_text string"
_SLICE_SCHEMA = (
    "table_idx bigint, headers array<string>, rows array<struct<"
    "row_idx:bigint, has_marker:boolean, cell_count:int, job_cell:string, td:array<string>>>"
)
# Sizes are in characters. Each cell and each row adds this overhead on top of its text length.
_SIZE_OVERHEAD = 8
_SLICE_SIZE = 1 << 16
_BATCH_SIZE = 1 << 20


def extract_table_rows(documents: DataFrame) -> DataFrame:
    """Return each HTML table row with its position, ``th`` and ``td`` values, and full text."""

    def parse_rows(document: markup.Document) -> Iterator[tuple[tuple, int]]:
        for table_idx, rows in enumerate(document.tables()):
            for row_idx, row in enumerate(rows):
                th, td, row_text = document.whole_row(row)
                texts = [*th, *td, row_text]
                size = sum(map(len, texts)) + _SIZE_OVERHEAD * len(texts)
                yield (table_idx, row_idx, th, td, row_text), size

    return _flat_map_documents(
        documents.select("report_id", "html"), _ROW_SCHEMA, parse_rows
    )


def split_tables(documents: DataFrame, aliases: Mapping[str, str] | None) -> DataFrame:
    """Replace ``html`` with ``table_idx``, the table's ``headers`` and a slice of its ``rows``.

    Each slice includes the headers, so cells can be mapped to columns without a join. Long tables
    are split into several slices to keep Spark rows small. An empty table yields one empty slice,
    and a document without tables yields one with a null ``table_idx``, so audits can count both.

    Only text needed for settlement or audits is extracted. Each row has the fields of
    ``report_tables.build_row_metadata``, plus its cells in ``td``, truncated to the header count.
    If a table is missing a required header, ``td`` is empty and its non-required headers are null.
    When ``aliases`` is None, this can only be detected for tables with too few headers.
    """
    required_headers = {
        header for headers in REQUIRED_HEADERS.values() for header in headers
    }
    alias_map = aliases or {}

    def parse_headers(
        document: markup.Document, indices: range
    ) -> tuple[list[str], int]:
        """Return a table's headers and the number of cells to extract from each row."""
        if aliases is None and len(indices) >= len(REQUIRED_HEADERS):
            return document.cells("th", indices), len(indices)
        texts = (document.cells("th", range(idx, idx + 1))[0] for idx in indices)
        masked_headers = [
            text if alias_map.get(text, text) in required_headers else None
            for text in texts
        ]
        canonical_names = {alias_map.get(text, text) for text in masked_headers}
        if all(
            canonical_names.intersection(headers)
            for headers in REQUIRED_HEADERS.values()
        ):
            return document.cells("th", indices), len(indices)
        return masked_headers, 0

    def parse_slices(document: markup.Document) -> Iterator[tuple[tuple, int]]:
        table_idx = None
        for table_idx, rows in enumerate(document.tables()):
            header_indices = (
                rows[HEADER_ROW_INDEX].th if len(rows) > HEADER_ROW_INDEX else range(0)
            )
            headers, width = parse_headers(document, header_indices)
            header_size = (
                sum(len(text or "") + _SIZE_OVERHEAD for text in headers)
                + _SIZE_OVERHEAD
            )
            slice_rows, size = [], 0
            for row_idx, (start, end, _, td_indices) in enumerate(rows):
                if size >= _SLICE_SIZE and size >= header_size:
                    yield (table_idx, headers, slice_rows), header_size + size
                    slice_rows, size = [], 0
                has_marker = document.text.find(TOTAL_LABEL, start, end) >= 0
                td = document.cells("td", td_indices[:width])
                if len(td) > JOB_CELL_INDEX:
                    job_cell = td[JOB_CELL_INDEX]
                else:
                    job_cell = "".join(
                        document.cells(
                            "td", td_indices[JOB_CELL_INDEX : JOB_CELL_INDEX + 1]
                        )
                    )
                slice_rows.append((row_idx, has_marker, len(td_indices), job_cell, td))
                size += (
                    sum(map(len, td)) + len(job_cell) + _SIZE_OVERHEAD * (len(td) + 2)
                )
            yield (table_idx, headers, slice_rows), header_size + size
        if table_idx is None:
            yield (None, [], []), _SIZE_OVERHEAD

    return _flat_map_documents(documents, _SLICE_SCHEMA, parse_slices)


def _flat_map_documents(
    documents: DataFrame,
    schema: str,
    parse_document: Callable[[markup.Document], Iterator[tuple[tuple, int]]],
) -> DataFrame:
    """Replace ``html`` with each document's parsed records, in size-bounded Arrow batches."""
    use_small_batches(documents.sparkSession)
    passthrough_fields = [field for field in documents.schema if field.name != "html"]
    parsed_schema = StructType.fromDDL(schema)
    record_type = to_arrow_type(parsed_schema)

    def build_batch(
        batch: pa.RecordBatch, doc_indices: list[int], records: list[tuple]
    ) -> pa.RecordBatch:
        passthrough = batch.drop_columns(["html"]).take(doc_indices)
        columns = [*passthrough.columns, *pa.array(records, record_type).flatten()]
        return pa.record_batch(
            columns, names=[*passthrough.schema.names, *parsed_schema.names]
        )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_indices, records, batch_size = [], [], 0
            for doc_idx, html in enumerate(batch["html"]):
                for record, size in parse_document(markup.Document(html.as_py() or "")):
                    doc_indices.append(doc_idx)
                    records.append(record)
                    batch_size += size
                    if batch_size >= _BATCH_SIZE:
                        yield build_batch(batch, doc_indices, records)
                        doc_indices, records, batch_size = [], [], 0
            if records:
                yield build_batch(batch, doc_indices, records)

    return documents.mapInArrow(
        parse_batches, StructType([*passthrough_fields, *parsed_schema])
    )
