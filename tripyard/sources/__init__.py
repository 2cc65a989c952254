"""Readers and writers at the edge of the warehouse: raw trip files, zone lookup, staging, archives."""
