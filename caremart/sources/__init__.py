"""Readers and writers for raw deliveries, the warehouse and text exports."""
