"""Call-centre analytics on Spark: load telephony feeds, report KPIs and check their reliability."""

__version__ = "0.1.0"
