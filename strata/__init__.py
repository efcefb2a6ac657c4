"""strata: bronze / silver / gold loading and analytics for CRM and ERP extracts on Spark.

The package turns raw customer, product and sales extracts into a cleaned silver layer
and a gold star schema (two dimensions and a sales fact), and reports on the result.
Everything is expressed with the DataFrame API so that Catalyst plans the work and the
same code runs on a laptop or on a large cluster.

Layout:
    functions/  column rules (pure ``Column -> Column`` cleansing expressions)
    operators/  reusable ``DataFrame -> DataFrame`` building blocks
    sources/    source schemas, readers, writers and delivered-file parsing
    plans/      the silver, gold, report, quality and load jobs
    streaming/  Structured Streaming versions of the sales ingest and aggregates
"""

from strata.session import build_session, ensure_checkpoint_dir

__all__ = ["build_session", "ensure_checkpoint_dir"]
