"""Batch jobs that write warehouse tables and topics. Each is safe to rerun if interrupted."""
