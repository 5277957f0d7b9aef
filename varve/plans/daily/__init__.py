"""Daily pipeline that keeps all five web tables in sync."""
