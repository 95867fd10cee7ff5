"""Incremental maintenance of the visit table as deliveries arrive."""
