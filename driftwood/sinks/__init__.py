"""Writers: replaced and partitioned tables, CSV objects, topics."""
