"""Where data comes from and goes to: landed tables, the topic, the keyed user table."""
