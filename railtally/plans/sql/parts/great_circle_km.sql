-- The distance between the enclosing query's stations `origin` and `destination`.
2 * 6371 * asin(sqrt(
    sin(radians(destination.latitude - origin.latitude) / 2) ** 2
    + cos(radians(origin.latitude)) * cos(radians(destination.latitude))
    * sin(radians(destination.longitude - origin.longitude) / 2) ** 2
))
