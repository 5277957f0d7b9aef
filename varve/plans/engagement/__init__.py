"""Engagement metrics: active users, growth, retention, identity resolution and estimates."""
