"""Structured Streaming jobs that update results incrementally as data arrives.

Panel data can arrive months late and must still be counted, so no watermark could safely evict
streaming state. These jobs persist their state in tables instead. Each batch scans the affected
months or household buckets and writes only the changed rows.
"""
