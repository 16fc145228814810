"""Build SaaS metrics on Spark, reconcile them against an independent computation, and certify those that match."""

from tallyseal.settings import GateLimits, ReportingPeriod

__all__ = ["GateLimits", "ReportingPeriod"]
