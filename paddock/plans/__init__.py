"""Logical plans: staging views, marts, analytical reports and quality checks."""
