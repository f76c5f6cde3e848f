"""Writers for versioned tables and published JSON documents."""
