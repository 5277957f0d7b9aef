"""Activity tracking: date lists and bitmaps per user, device and host."""
