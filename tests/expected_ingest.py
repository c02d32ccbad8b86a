"""Expected page ingestion output, computed with the reference extractor and the cleaning SQL."""

from jobtide.queries.cleaning import CLEAN_LISTINGS_SQL
from tests import plain_pages
from tests.support import run_sql, write_tables


def expected_ingested_rows(pages, work_dir):
    raw = [row | {"ingest_seq": seq} for seq, row in enumerate(plain_pages.feed(pages))]
    cleaned = run_sql(
        write_tables(work_dir / "expected", raw_listings=raw), CLEAN_LISTINGS_SQL
    )
    return [raw[row["ingest_seq"]] | row for row in cleaned]
