"""Structured Streaming jobs."""

from .latest_sale import current_latest, latest_sale_stream, sales_stream, start_latest_sales

__all__ = ["current_latest", "latest_sale_stream", "sales_stream", "start_latest_sales"]
