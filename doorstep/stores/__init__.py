"""Incremental result stores. Writes only add files, so an interrupted run cannot corrupt them."""
