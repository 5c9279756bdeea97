"""User-agent pool of the scraper, read from an agent file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcrawl.config import MIN_AGENT_LENGTH, MOBILE_WORDS
from spendcrawl.functions.text import strip_whitespace


def filter_agent_lines(
    lines: DataFrame, min_length: int = MIN_AGENT_LENGTH, mobile_words=MOBILE_WORDS
) -> DataFrame:
    """Desktop agents the scraper may send: ``line_no, agent``.

    Each line is stripped of white space; it is kept when non-empty, not a ``#``
    comment, at least ``min_length`` characters long and free of mobile-device
    words in any letter case. Repeated lines all stay.
    """
    agent = strip_whitespace("line")
    mobile = "|".join(mobile_words)
    return (
        lines.select("line_no", agent.alias("agent"))
        .where(
            (F.length("agent") >= min_length)
            & ~F.col("agent").startswith("#")
            & ~F.lower(F.col("agent")).rlike(mobile)
        )
    )


def agent_pool(lines: DataFrame, **kwargs) -> DataFrame:
    """The filtered pool; fails when the file holds no usable agent."""
    pool = filter_agent_lines(lines, **kwargs)
    if pool.isEmpty():
        raise ValueError("the user-agent file has no usable desktop agent")
    return pool
