"""DataFrame-to-DataFrame operators: cleaning, star-schema transforms and analyses."""
