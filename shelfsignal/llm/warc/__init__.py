"""Write web pages to WARC 1.1 archives, and read archives with segmented and chunked records."""

from shelfsignal.llm.warc.reading import read_records, resolve_revisits
from shelfsignal.llm.warc.writing import ArchiveSettings, write_archives

__all__ = ["ArchiveSettings", "read_records", "resolve_revisits", "write_archives"]
