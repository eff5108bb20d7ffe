"""Sources and sinks: files, lines of text and catalog tables."""
from tabulon.sources.files import (
    field_counts,
    from_rows,
    json_paths,
    parse_adjacency,
    parse_lines,
    parse_matrix_entries,
    read_csv,
    read_json_paths,
    read_lenient,
    read_table,
    read_text,
    read_typed,
    write_key_value,
    write_single_file,
    write_text,
)

__all__ = [
    "field_counts",
    "from_rows",
    "json_paths",
    "parse_adjacency",
    "parse_lines",
    "parse_matrix_entries",
    "read_csv",
    "read_json_paths",
    "read_lenient",
    "read_table",
    "read_text",
    "read_typed",
    "write_key_value",
    "write_single_file",
    "write_text",
]
