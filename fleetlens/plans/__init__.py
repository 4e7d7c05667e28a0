"""Jobs that combine operators or write tables: composite device views, loads of
the three inputs, roll-up tables, the hotspot summary and delivery export."""
