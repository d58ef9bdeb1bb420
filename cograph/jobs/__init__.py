"""Batch jobs that write durable outputs and can be rerun, resumed or refreshed safely."""
