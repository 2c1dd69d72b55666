"""Card payment fraud monitoring on Apache Spark, in batch and streaming modes."""

from cardvigil.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
