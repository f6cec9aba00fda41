"""Batch jobs that write data: end-to-end loads, individual stages, repairs and downstream exports."""
