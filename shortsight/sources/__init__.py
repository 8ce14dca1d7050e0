"""Raw-table schemas, typed scans and result publishing."""

from shortsight.sources.readers import (
    SchemaMismatch,
    publish,
    read_source,
    read_source_jdbc,
    read_sources,
    source_path,
    validate_source,
)
from shortsight.sources.schemas import DDL, GRAIN_KEYS, LOAD_TIME, TABLES, schema_of

__all__ = [
    "DDL", "GRAIN_KEYS", "LOAD_TIME", "TABLES", "SchemaMismatch", "publish",
    "read_source", "read_source_jdbc", "read_sources", "schema_of", "source_path", "validate_source",
]
