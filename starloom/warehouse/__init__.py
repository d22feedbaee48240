"""Build and publish the star schema: five dimensions and the sales and order fact tables."""
