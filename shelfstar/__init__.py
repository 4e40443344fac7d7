"""shelfstar: a Spark star schema for an online shop's item, promotion and purchase feeds."""

__version__ = "0.1.0"
