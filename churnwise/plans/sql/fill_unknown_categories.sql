-- Null categories of the tuned model's inputs become 'Unknown'.
SELECT customerID, coalesce(Contract, 'Unknown') AS Contract, coalesce(PaymentMethod, 'Unknown') AS PaymentMethod,
       coalesce(InternetService, 'Unknown') AS InternetService, coalesce(gender, 'Unknown') AS gender,
       coalesce(Partner, 'Unknown') AS Partner, coalesce(Dependents, 'Unknown') AS Dependents
FROM subscribers
