"""Warehouse schema definitions: fields and their domains, tables and their layout, and dimensions."""
