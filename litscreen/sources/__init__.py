"""Inputs and outputs: landed XML pages, the record parser and the XML export."""
