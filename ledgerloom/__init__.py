"""Spark jobs for company filings and market data.

The package finds filings that a filing store lacks or holds in an older
version, maps tagged facts to standard accounting fields, audits those
mappings, keeps incremental tables current, and derives returns, spreads and
factor portfolios from price and fundamentals tables.  Every operator takes
and returns DataFrames, so the same code serves batch jobs and the
micro-batches of a stream.
"""

__all__ = ["schemas", "session"]
