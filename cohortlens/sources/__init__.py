"""Readers and writers: raw deliveries, saved visit sheets and exports."""
