"""Incremental loading and analysis of procurement and inventory data on Apache Spark."""

from procure_spark.domains import DOMAINS, GRN, ISSUE, PUR, Domain, domain_named
from procure_spark.session import build_session

__all__ = ["DOMAINS", "GRN", "ISSUE", "PUR", "Domain", "build_session", "domain_named"]
