"""tomo: a Spark-native analytics engine for an online bookstore.

The package cleans raw catalogue, price, user and sales files into a normalised,
constraint-checked store; reports on sales by title, author, publisher and
language; applies discounts, purchases and invoice cancellations in bulk; and
turns reader ratings into book suggestions. Every job is a DataFrame plan built
from Spark's own functions, so Catalyst and adaptive execution choose the
physical strategy.
"""

from tomo.session import build_session, checkpoint_dir, pin

__all__ = ["build_session", "checkpoint_dir", "pin"]
