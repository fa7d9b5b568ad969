"""Reports on device activity and retention."""
