"""Readers and schemas for post tables and lookup tables."""

from .lookups import EmojiTable, FoldTable, bounded_rows, read_emoji, read_folds, read_market_topics
from .readers import (align_live_id, read_labelled_posts, read_live_aligned, read_live_posts,
                      read_posts_json, read_table, table_path)
from . import schemas

__all__ = [
    "EmojiTable", "FoldTable", "bounded_rows", "read_emoji", "read_folds", "read_market_topics",
    "align_live_id", "read_labelled_posts", "read_live_aligned", "read_live_posts", "read_posts_json",
    "read_table", "table_path", "schemas",
]
