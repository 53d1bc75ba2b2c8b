"""Jobs that plan regions, route records to them and summarise their contents."""
