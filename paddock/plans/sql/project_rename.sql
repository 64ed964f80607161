SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name AS constructor_name,
       nationality AS constructor_nationality, url AS wikipedia_url
FROM constructors
