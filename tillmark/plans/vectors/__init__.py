"""Jobs for tables that store one high-dimensional feature vector per row."""
