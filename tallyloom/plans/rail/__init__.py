"""Rail freight: shipments, routes and rolling stock, loaded from a feed of coupling messages."""
