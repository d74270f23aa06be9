"""Entity resolution and record linkage for records without a shared key."""
